"""Delivery of a stream to topics through any client, without repeating what was confirmed.

Each micro-batch is first put down in an outbox, then sent from there, and every
confirmation is written beside it as soon as it arrives.  When a batch has to be run
again, after a lost executor or a restart, only messages without a
confirmation are sent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.streaming.folders import exists, remove

#: Messages sent to a topic at once.
SENT_AT_ONCE = 500
DELIVERIES = "_id long, topic string, delivered_to string, error string"

#: Sends values to a topic and returns an error for each one, None where the topic has confirmed it.
Send = Callable[[str, Sequence[bytes]], Sequence[str | None]]


def _sending(send: Send, default_topic: str, folder: str):
    """Send rows by topic; those that their topic refuses go to the default topic with the error on record."""

    def attempt(topic: str, rows: pd.DataFrame) -> pd.Series:
        return pd.Series(list(send(topic, [bytes(v) for v in rows["value"]])), rows.index, dtype=object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        system.create_dir(root, recursive=True)
        for batch in batches:
            for topic, own in batch.groupby("topic"):
                for start in range(0, len(own), SENT_AT_ONCE):
                    rows = own.iloc[start : start + SENT_AT_ONCE]
                    errors = attempt(topic, rows)
                    refused = rows[errors.notna()]
                    lost = attempt(default_topic, refused) if len(refused) else errors.iloc[:0]
                    out = pd.DataFrame({
                        "_id": rows["_id"], "topic": topic, "error": errors,
                        "delivered_to": errors.map(lambda e: default_topic if isinstance(e, str) else topic),
                    }).drop(lost[lost.notna()].index)
                    pq.write_table(
                        pa.Table.from_pandas(out[["_id", "topic", "delivered_to", "error"]], pa.schema([
                            ("_id", pa.int64()), ("topic", pa.string()), ("delivered_to", pa.string()), ("error", pa.string()),
                        ]), preserve_index=False), f"{root}/{uuid.uuid4().hex}.parquet", filesystem=system,
                    )
                    if lost.notna().any():
                        raise RuntimeError(f"{default_topic} refused {lost.notna().sum()} messages: {lost.dropna().iloc[0]}")
            yield batch[["_id"]]

    return run


def deliver_batch(batch: DataFrame, batch_id: int, send: Send, state_dir: str, default_topic: str) -> None:
    """Send the messages of one micro-batch that aren't confirmed yet."""
    spark = batch.sparkSession
    outbox, confirmed = f"{state_dir}/outbox/{batch_id}", f"{state_dir}/confirmed/batch_id={batch_id}"
    if not exists(spark, f"{outbox}/_SUCCESS"):  # numbered once, so that a second run knows each message again
        batch.select("topic", "value", F.monotonically_increasing_id().alias("_id")).write.mode("overwrite").parquet(outbox)
    waiting = spark.read.schema("topic string, value binary, _id long").parquet(outbox).where(
        F.col("topic").isNotNull() & F.col("value").isNotNull()
    )
    if exists(spark, confirmed):
        waiting = waiting.join(spark.read.schema(DELIVERIES).parquet(confirmed).select("_id"), "_id", "left_anti")
    waiting.mapInPandas(_sending(send, default_topic, confirmed), "_id long").write.format("noop").mode("overwrite").save()


def deliver(
    events: DataFrame, send: Send, state_dir: str, checkpoint: str, default_topic: str = "undelivered",
    processing_time: str | None = None,
):
    """Start delivering the stream ``events(topic, value)``; returns the running query.

    ``send`` runs in the tasks.  Messages that their topic refuses go to
    ``default_topic``; if that refuses them too, the query fails and sends them
    again when it is restarted.  A confirmation that is lost on its way is
    the only cause of a repeated message.  Rows without topic or value are left
    out.  Without ``processing_time`` the query stops at the end of what has landed.
    ``state_dir`` must be shared by all executors.
    """
    outboxes: list[str] = []

    def run(batch: DataFrame, i: int) -> None:
        while outboxes:  # of earlier batches, which are committed
            remove(batch.sparkSession, outboxes.pop())
        new = not exists(batch.sparkSession, f"{state_dir}/outbox/{i}")
        deliver_batch(batch, i, send, state_dir, default_topic)
        if new:
            outboxes.append(f"{state_dir}/outbox/{i}")

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (
        events.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
        .foreachBatch(run).start()
    )


def deliveries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every confirmed message: the topic it was for, the one that has it, and the error if they differ."""
    return spark.read.schema(f"{DELIVERIES}, batch_id long").parquet(f"{state_dir}/confirmed")
