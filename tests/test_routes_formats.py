"""Routes, format conversion and envelopes on small built rows (all made up for the test)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from skein.operators import envelope as E
from skein.operators import formats as FM
from skein.operators import routes as R
from skein.plans import feeds


def _bodies(spark, bodies):
    return spark.createDataFrame([(f"m{i}", i, b) for i, b in enumerate(bodies)], "msg_id string, offset bigint, body string")


def test_filters(spark):
    df = _bodies(spark, ["abc", "xabc", "abc\nx", "", "ab c "])
    assert [r.body for r in R.filter_regex(df, "a.c").collect()] == ["abc"]
    assert [r.body for r in R.filter_regex(df, "(abc)?").collect()] == ["abc", ""]
    assert [r.body for r in R.filter_contains(df, "bc").collect()] == ["abc", "xabc", "abc\nx"]
    assert [r.body for r in R.filter_starts_with(df, "ab").collect()] == ["abc", "abc\nx", "ab c "]
    assert [r.body for r in R.filter_ends_with(df, "c ").collect()] == ["ab c "]


def test_xpath_filter_and_split(spark):
    docs = [
        "<order><status>HOLD</status><item sku='1'/><item sku='2'><q>3</q></item></order>",
        "<o:order xmlns:o='urn:x'><o:item sku='9'/></o:order>",
        "<order xmlns='urn:x'><status>HOLD</status></order>",
        "<a><b>", "<a/>junk", "<a/><a/>", "not xml",
    ]
    df = _bodies(spark, docs)
    assert [r.msg_id for r in R.filter_xpath(df, "/order[status='HOLD']").collect()] == ["m0"]
    assert [r.msg_id for r in R.filter_xpath(df, "/n:order/n:status", {"n": "urn:x"}).collect()] == ["m2"]
    assert [r.msg_id for r in R.filter_xpath(df, "not(/order/status)").collect()] == ["m1", "m2"]
    nodes = {(r.msg_id, r.part_no): r.node for r in R.split_xpath(df, "/n:order/n:item", {"n": "urn:x"}).collect()}
    assert nodes == {("m1", 0): '<o:item sku="9" xmlns:o="urn:x"/>'}
    plain = [r.node for r in R.split_xpath(df, "/order/item").orderBy("part_no").collect()]
    assert plain == ['<item sku="1"/>', '<item sku="2"><q>3</q></item>']
    assert [r.node for r in R.split_xpath(df, "/order/item/@sku").orderBy("part_no").collect()] == ["1", "2"]


def test_split_xml_tag_keeps_nesting_and_source_text(spark):
    df = _bodies(spark, ["<r><x a='1'><x>in</x></x> <x/><xy>no</xy><x>unclosed"])
    got = [r.element for r in R.split_xml_tag(df, "x").orderBy("part_no").collect()]
    assert got == ["<x a='1'><x>in</x></x>", "<x/>"]


def test_split_token_and_route(spark):
    df = _bodies(spark, [",a,,b,", "x,y", "zzz", ""])
    pieces = [(r.msg_id, r.part_no, r.piece) for r in R.split_token(df, ",").orderBy("msg_id", "part_no").collect()]
    assert pieces == [("m0", 1, "a"), ("m0", 3, "b"), ("m1", 0, "x"), ("m1", 1, "y"), ("m2", 0, "zzz")]
    r = R.Route(filter=("contains", "x"), split=("token", ","), prefix="[", suffix="]")
    assert [x.body for x in R.route(df, r).orderBy("part_no").collect()] == ["[x]", "[y]"]
    assert R.route(df, R.Route()).count() == 4


def test_decorate_templates(spark):
    df = _bodies(spark, ["b"])
    out = R.decorate(df, "#HOSTNAME/#HOSTIP ", "#TIMESTAMP#CRLF#LF", "h", "1.2.3.4", 42).first().body
    assert out == "h/1.2.3.4 b42\r\n\n"


def test_csv_conversions(spark):
    df = _bodies(spark, ["  1,x,y  ", 'q,"a,""b""",', "solo"])
    fields = {r.msg_id: r.fields for r in FM.csv_to_fields(df, ["a", "b"]).collect()}
    assert fields["m0"] == {"a": "1", "b": "x", "column2": "y"}
    quoted = {r.msg_id: r.fields for r in FM.csv_to_fields(df, ["a", "b"], quote='"').collect()}
    assert quoted["m1"] == {"a": "q", "b": 'a,"b"', "column2": ""}
    assert quoted["m2"] == {"a": "solo"}
    last_wins = {r.msg_id: r.fields for r in FM.csv_to_fields(df, ["column1", "column2"]).collect()}
    assert last_wins["m0"] == {"column1": "1", "column2": "y"}
    js = {r.msg_id: r.json for r in FM.csv_to_json(df, ["a", "b"]).collect()}
    assert js["m0"] == '{"a":"1","b":"x","column2":"y"}\n'
    xml = {r.msg_id: r.xml for r in FM.csv_to_xml(_bodies(spark, ['1,"x,y"']), ["a", "b"], quote='"').collect()}
    assert xml["m0"] == '<?xml version="1.0" encoding="UTF-8" standalone="no"?><csvData><a>1</a><b>x,y</b></csvData>\n'


def test_json_to_xml(spark):
    df = _bodies(spark, ['{"b":[1,2.50],"a":{"y":null,"x":"a<b&c"},"t":true}', "[1]", "{bad", '{"a":[1,2]}'])
    got = {r.msg_id: (r.xml, r.error) for r in FM.json_to_xml(df).collect()}
    decl = '<?xml version="1.0" encoding="UTF-8" standalone="no"?>'
    assert got["m0"] == (decl + "<jsonData><a><x>a&lt;b&amp;c</x><y></y></a><b>1</b><b>2.50</b><t>true</t></jsonData>\n", None)
    assert got["m3"] == (decl + "<jsonData><a>1</a><a>2</a></jsonData>\n", None)
    assert got["m1"][0] is None and got["m1"][1] and got["m2"][0] is None and got["m2"][1]


def test_xml_to_json(spark):
    df = _bodies(spark, ["<order id='7'><c>02</c><i>1</i><i>2</i><n>t<b>x</b>u</n></order>", "<a>"])
    got = {r.msg_id: (r.json, r.error) for r in FM.xml_to_json(df).collect()}
    assert json.loads(got["m0"][0]) == {"order": {"id": "7", "c": "02", "i": ["1", "2"], "n": {"b": "x", "content": ["t", "u"]}}}
    assert got["m1"][0] is None and got["m1"][1]


def test_conversions_read_bodies_of_any_content_type(spark, scratch_dir):
    rows = [
        ("a", "xml", "<a>1</a>"), ("b", None, " <b>2</b>"), ("c", "feed", "<rss>3</rss>"), ("d", None, "<d>"), ("e", "xml", ""),
        ("f", "text", "a  b\nc"), ("g", "json", "{}"), ("h", "xml", None),
    ]
    feed = spark.createDataFrame(
        [(i, n, None if v is None else v.encode(), {"content_type": t} if t else None) for n, (i, t, v) in enumerate(rows)],
        "msg_id string, offset bigint, value binary, props map<string,string>",
    )
    feed.write.parquet(f"{scratch_dir}/feed_messages.parquet")
    got = {r.msg_id: (r.json and json.loads(r.json), r.error is None) for r in feeds.xml_to_json(spark, scratch_dir).collect()}
    assert got == {
        "a": ({"a": "1"}, True), "b": ({"b": "2"}, True), "c": ({"rss": "3"}, True), "d": (None, False), "e": (None, False),
    }
    named = {r.msg_id: r.output for r in feeds.named_transform(spark, scratch_dir).collect()}
    assert set(named) == set("abcdefg") and named["f"] == "a\tb\nc" and named["g"] == "{}"


def test_xml_columns_and_leaves(spark):
    df = _bodies(spark, ["<incidents><incident><road>R1</road><severity> 2 </severity></incident><incident><road>R2</road></incident></incidents>", "<incidents>"])
    cols = {r.msg_id: (r.road, r.severity) for r in FM.xml_columns(df, {"road": "/incidents/incident/road", "severity": "/incidents/incident/severity"}).collect()}
    assert cols == {"m0": ("R1", " 2 "), "m1": (None, None)}
    leaves = [(r.leaf_no, r.path, r.text) for r in FM.xml_leaves(df, ["msg_id"]).orderBy("leaf_no").collect()]
    assert leaves == [(0, "incidents.incident.road", "R1"), (1, "incidents.incident.severity", "2"), (2, "incidents.incident.road", "R2")]


def test_feed_entries(spark):
    rss = "<rss><channel><title>T</title><item><title>a</title></item><item><title>b</title></item></channel></rss>"
    atom = "<feed xmlns='http://www.w3.org/2005/Atom'><title>F</title><entry><title>e1</title></entry></feed>"
    df = spark.createDataFrame([("u1", rss), ("u2", atom), ("u3", "<x/>")], "origin string, body string")
    got = [(r.origin, r.entry_no, r.title, r.entry) for r in FM.feed_entries(df, "origin").orderBy("origin", "entry_no").collect()]
    assert got == [("u1", 0, "a", "<item><title>a</title></item>"), ("u1", 1, "b", "<item><title>b</title></item>"),
                   ("u2", 0, "e1", "<entry><title>e1</title></entry>")]
    whole = FM.feed_entries(df, "origin", split_entries=False).collect()
    assert sorted(r.origin for r in whole) == ["u1", "u2"] and all(r.entry_no is None for r in whole)


def test_pubsub_envelope(spark):
    df = spark.createDataFrame(
        [("1", "2026-03-01 00:00:01.5", bytearray(b'he said "hi"\\'), {"z": "1", "data": "x", 'q"': "v\\"}),
         ("2", "2026-03-01 00:00:00", bytearray(b""), None), ("3", "2026-03-01 00:00:00", None, None),
         ("4", "2026-03-01 00:00:00", bytearray(b"p"), None)],
        "message_id string, publish_time string, data binary, attributes map<string,string>",
    ).withColumn("publish_time", F.col("publish_time").cast("timestamp"))
    got = {r.message_id: r.event for r in FM.pubsub_envelope(df).collect()}
    assert set(got) == {"1", "4"}
    assert json.loads(got["1"]) == {"PublishTime": "1772323201500", "data": 'he said "hi"\\', "q\"": "v\\", "z": "1"}
    assert list(json.loads(got["1"])) == sorted(json.loads(got["1"]))
    assert {r.event for r in FM.pubsub_envelope(df, payload_only=True).collect()} == {'he said "hi"\\', "p"}


def test_routed_topics(spark):
    df = spark.createDataFrame(
        [("a", "c", 0, 1, bytearray(b"x"), {"DESTINATION": "orders"}), ("b", "c", 0, 2, bytearray(b"y"), {"DESTINATION": "Orders"}),
         ("c", "c", 0, 3, bytearray(b""), None), ("d", "c", 0, 4, bytearray(b" "), None), ("e", "c", 0, 5, None, None)],
        "msg_id string, channel string, partition int, offset bigint, value binary, props map<string,string>",
    )
    got = {r.msg_id: r.topic for r in E.routed(df).collect()}
    assert got == {"a": "orders", "b": "unrouted", "d": "unrouted"}


def test_dirty_documents_give_errors_and_spare_other_rows(spark):
    """Made-up damaged documents: each has a NULL result and an error."""
    from pyspark.sql import functions as F

    from skein.functions import xmltools as X

    deep = "[" * 20_000 + "]" * 20_000
    rows = spark.createDataFrame([('{"a": 1}',), ('{"a": NaN}',), ('{"a": "\\ud83d"}',), (f'{{"a": {deep}}}',)], "t string")
    got = [r.r for r in rows.select(X.json_to_xml_text("t").alias("r")).collect()]
    assert got[0].xml and not got[0].error and all(g.xml is None and g.error for g in got[1:])
    xml = ['<?xml version="1.0" encoding="ISO-8859-1"?><a>é</a>', "<b>" * 5000 + "</b>" * 5000]
    got = [r.r for r in spark.createDataFrame([(x,) for x in xml], "t string").select(X.xml_to_json_text(F.col("t")).alias("r")).collect()]
    assert got[0].json == '{"a":"é"}\n' and got[1].json == '{"b":' * 5000 + '""' + "}" * 5000 + "\n"


def test_tags_in_attributes_and_comments_are_text():
    from skein.functions.xmltools import outer_texts

    text = '<r><item n="a>b"/><!-- <item> --><item>x</item></r>'
    assert outer_texts(text, "item") == ['<item n="a>b"/>', "<item>x</item>"]


def test_search_index_delivery_reports_failures(spark):
    import json

    from skein.sources.sinks import post_search_index

    def post(body):  # a made-up endpoint that refuses one document
        ids = [json.loads(line)["index"]["_id"] for line in body.splitlines()[::2]]
        return [(i, i != "2", "refused" if i == "2" else None) for i in ids]

    got = post_search_index(spark.createDataFrame([("1", "a"), ("2", "b")], "id string, t string"), "logs", "id", post).collect()
    assert sorted(map(tuple, got)) == [("1", True, None), ("2", False, "refused")]
