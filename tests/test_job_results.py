"""Whole jobs on small tables made up for the test, with the rows they must give."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from skein.operators import envelope as E
from skein.plans import feeds

FEED = (
    "msg_id string, source string, channel string, partition int, offset bigint, ts timestamp, key binary, value binary, "
    "props map<string,string>"
)
LOG = (
    "source string, seq bigint, rec_type int, txn_id int, table_id int, flags int, epoch_s bigint, user_id int, header_size int, "
    "payload_size int, scheme int, var_lengths array<int>, payload binary, row map<string,string>"
)
NOON = dt.datetime(2026, 3, 1, 12)


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    def message(i, value, kind=None, channel="orders.inbound"):
        return (f"m{i}", "s", channel, 0, i, NOON, None, value, {"content_type": kind} if kind else None)

    log = {"timestamp": "10/Oct/2026:13:55:36 -0700", "bytes": "-", "clientip": "10.0.0.1", "verb": "GET", "request": "/", "response": 200}
    rows = [
        message(0, b"<a><b>1</b></a>", "xml"), message(1, b'{"k": [1, null]}', "json"), message(2, b"x,y", "csv"),
        message(3, b"plain\xff", "text"), message(4, None, "xml"), message(5, json.dumps(log).encode(), channel="logs"),
        message(6, b"", "json"), message(7, b'{"timestamp": 1} {}', channel="logs"), message(8, b"<a>", "xml"),
    ]
    folder = tmp_path_factory.mktemp("feed")
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{folder}/feed_messages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    def record(seq, kind, txn=None, table=None, row=None, payload=b"", flags=0, epoch=None, lengths=None, source="s"):
        return (source, seq, kind, txn, table, flags, epoch, None, 40, len(payload), 1, lengths, payload, row)

    rows = [
        record(1, 200, table=101, payload=b"id integer, name varchar(9), price decimal(8,2)"), record(2, 1, 7, epoch=90),
        record(3, 40, 7, 101, {"id": "5", "name": "O'Neil \"x\"", "price": "1.5"}, b"\0\0\0\5" + (150).to_bytes(8, "big") + b"O'Neil", lengths=[6]),
        record(4, 200, table=101, payload=b"name varchar(9), id bigint"),
        record(5, 43, 7, 101, {"id": "6", "name": None}, (6).to_bytes(8, "big") + b"Zo\xc3\xab", None, lengths=[4]),
        record(6, 119, 7, 101), record(7, 2, 7, epoch=100), record(8, 41, 8, 101, {"id": "9"}, lengths=[]),
        record(9, 40, 7, 101, {"id": "7"}, b"\0\0\0\7", source="early", lengths=[]),
        record(10, 200, table=101, payload=b"id smallint", source="early"),
        record(11, 40, 7, 101, {"id": "8"}, b"\0\x08", source="early", lengths=[]),
    ]
    folder = tmp_path_factory.mktemp("log")
    spark.createDataFrame(rows, LOG).write.parquet(f"{folder}/cdc_log.parquet")
    tables = [(101, "shop.item", None)]
    spark.createDataFrame(tables, "table_id int, table_name string, columns array<string>").write.parquet(f"{folder}/capture_tables.parquet")
    return str(folder)


def test_conversion_by_content_type(spark, feed_dir):
    found = {r.msg_id: (r.output, r.error is not None) for r in feeds.feed_format_conversion(spark, feed_dir).collect()}
    assert found["m0"] == ('{"a":{"b":"1"}}\n', False) and found["m3"] == (None, True) and found["m8"] == (None, True)
    assert found["m1"][0].endswith("<jsonData><k>1</k><k></k></jsonData>\n") and found["m6"] == (None, True) and "m4" not in found
    assert json.loads(found["m2"][0]) and not found["m2"][1]


def test_stage_stats(spark):
    rows = [(b"abc", "xy"), (b"de", None), (b"", "zzz"), (None, None)]
    stage = spark.createDataFrame(rows, "value binary, out string")
    assert tuple(E.stage_stats(stage, stage, "value", "out").first()) == (3, 5, 1, 2)


def test_index_loads(spark, feed_dir, tmp_path):
    (doc,) = feeds.access_log_index_load(spark, feed_dir, str(tmp_path / "logs")).collect()
    assert (doc.doc_id, doc.event_time, doc.bytes, doc.response) == ("m5", dt.datetime(2026, 10, 10, 20, 55, 36), None, 200)
    failures = {r.msg_id: r.reason for r in spark.read.parquet(f"{tmp_path}/logs/failures").collect()}
    assert failures["m3"] == "invalid UTF-8" and failures["m7"] == "not a JSON object" and "m1" not in failures
    lines = [json.loads(r.value) for r in feeds.write_search_index(spark, feed_dir, str(tmp_path / "all")).collect()]
    ids = {line["index"]["_id"] for line in lines if "index" in line}
    assert ids == {f"m{i}" for i in range(9) if i != 4} and len(lines) == 2 * len(ids)


def test_topic_records(spark):
    rows = [("t", 0, 5, NOON, b"k", b"\x00\xff"), ("t", 0, 6, NOON, None, None)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    found = [r for r in E.kafka_bytes_events(records).collect() if r.value is not None]
    assert [(r.offset, bytes(r.value)) for r in found] == [(5, b"\x00\xff")]
