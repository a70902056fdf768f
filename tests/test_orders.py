"""Order lines from mixed messages (all made up for the test)."""

from __future__ import annotations

from decimal import Decimal

from skein.operators import orders as O
from skein.plans import feeds

SCHEMA = "msg_id string, channel string, partition int, offset bigint, value binary"


def _messages(spark, bodies):
    rows = [(f"m{i:02}", "c", 0, i, b if b is None else b.encode("utf-8", "surrogatepass")) for i, b in enumerate(bodies)]
    return O.first_bodies(spark.createDataFrame(rows, SCHEMA))


def test_lines_of_both_formats(spark):
    found = O.order_lines(_messages(spark, [
        '<o:order xmlns:o="urn:x" id="7"><o:customer>Ann &amp; <b>Co</b></o:customer><o:item sku="S1"><o:qty> 2 </o:qty>'
        "<o:price>1.50</o:price></o:item><wrap><item/></wrap><item/></o:order>",
        '{"order_id": "8", "customer": {"name": "B\\u00f6\\ud800"}, "items": [{"sku": 5, "qty": 2.5, "price": 1.505}, "odd", {"qty": 99999999999}]}',
        '{"order_id": 1e2, "items": [{"price": 123456789.1, "sku": null, "qty": true}]}',
        '\ufeff <order><item sku=""/></order>',
    ])).orderBy("msg_id", "item_no").collect()
    assert [tuple(r) for r in found] == [
        ("m00", 0, "xml", 7, "Ann & Co", "S1", 2, Decimal("1.50")), ("m00", 1, "xml", 7, "Ann & Co", None, None, None),
        ("m01", 0, "json", 8, "Bö\ufffd", "5", None, None), ("m01", 1, "json", 8, "Bö\ufffd", None, None, None),
        ("m01", 2, "json", 8, "Bö\ufffd", None, None, None), ("m02", 0, "json", None, None, None, None, None),
        ("m03", 0, "xml", None, None, "", None, None),
    ]


def test_what_is_no_order(spark):
    bodies = [
        "<order><item></order>", '{"order_id": 1, "items": []} {}', '{"order_id": NaN, "items": []}', "<orders/>", "plain < text",
        '{"items": [{}]}', '{"order_id": 1, "items": {}}', "[1]", "", None, '{"a":' * 100_000,
    ]
    messages = _messages(spark, bodies)
    assert O.order_lines(messages).collect() == []
    refused = {r.msg_id: (r.reason.split(":")[0], r.body) for r in O.malformed(messages).collect()}
    assert refused == {
        "m00": ("not well-formed XML", bodies[0]), "m01": ("invalid JSON", bodies[1]), "m02": ("invalid JSON", bodies[2]),
        "m10": ("JSON nested too deeply", bodies[10]),
    }


def test_first_delivery_counts(spark, tmp_path):
    def order(n):
        return f'{{"order_id":{n},"items":[{{"qty":{n}}}]}}'.encode()

    rows = [
        ("a", "y", 0, 1, order(1)), ("a", "x", 1, 9, order(2)), ("a", "x", 1, 8, b""), ("a", "x", 0, 99, None),
        ("b", "x", 0, 5, b"text"), ("b", "x", 0, 6, order(3)), ("c", "x", 0, 7, order(4)), ("c", "x", 0, 7, order(4)),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/feed_messages.parquet")
    lines = feeds.order_lines_intake(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.msg_id, r.order_id) for r in lines.collect()) == [("a", 2), ("c", 4)]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 0
