"""Delivery through a client that fails now and then (client and messages made up for the test)."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skein.streaming import delivery


def test_confirmed_messages_are_sent_once(spark, tmp_path):
    topics = tmp_path / "topics"
    topics.mkdir()

    def send(topic, values):
        """Appends to a file for each topic; ``locked`` refuses everything, ``broken`` fails until it is mended."""
        if topic == "locked":
            return ["locked"] * len(values)
        if topic == "broken" and not (topics / "mended").exists():
            raise ConnectionError("broken")
        with open(topics / topic, "ab") as out:
            out.writelines(v + b"\n" for v in values)
        return [None] * len(values)

    def received():
        return {p.name: sorted(p.read_text().split()) for p in topics.iterdir() if p.name != "mended"}

    def land(rows):
        spark.createDataFrame(rows, "topic string, value binary").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    def run():
        events = spark.readStream.schema("topic string, value binary").parquet(f"{tmp_path}/in")
        delivery.deliver(events, send, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()

    many = [f"a{i}" for i in range(1200)]
    land([("alpha", v.encode()) for v in many] + [("broken", b"b"), ("locked", b"c"), ("alpha", None), (None, b"d")])
    with pytest.raises(StreamingQueryException):
        run()
    assert received() == {"alpha": sorted(many)}
    Path(topics / "mended").touch()
    run()
    assert received() == {"alpha": sorted(many), "broken": ["b"], "undelivered": ["c"]}
    land([("alpha", b"z")])
    run()
    assert received()["alpha"] == sorted([*many, "z"])
    found = delivery.deliveries(spark, f"{tmp_path}/state")
    assert found.count() == 1203 and found.where("topic <> delivered_to").select("topic", "delivered_to", "error").collect() == [
        ("locked", "undelivered", "locked")
    ]
