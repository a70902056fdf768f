"""Envelope-level work on landed topic records: decoding, routing to topics, stage counters."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.routes import drop_empty

DEFAULT_TOPIC = "unrouted"
KNOWN_TOPICS = ("orders", "billing", "shipping", "inventory", "audit", "errors", "adt", "orm", "oru")


def topic_text(df: DataFrame) -> DataFrame:
    """Topic records with text bodies: invalid UTF-8 replaced, and whether it was valid."""
    text = F.col("value").cast("string")
    return df.where(F.col("value").isNotNull()).select(
        F.col("channel").alias("topic"), "partition", "offset", "ts",
        F.make_valid_utf8(text).alias("body"), F.is_valid_utf8(text).alias("valid"),
    )


def kafka_bytes_events(records: DataFrame) -> DataFrame:
    """Records in the Kafka source layout as opaque byte events; the key is dropped."""
    return records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "value")


def destination_topic(props: Column, default_topic: str, known_topics: Iterable[str] | None) -> Column:
    """The DESTINATION property when it names a known topic exactly, else the default topic."""
    dest = props.getItem("DESTINATION")
    if known_topics is None:
        return F.coalesce(F.when(dest != "", dest), F.lit(default_topic))
    return F.when(dest.isin(list(known_topics)), dest).otherwise(F.lit(default_topic))


def routed(df: DataFrame, default_topic: str = DEFAULT_TOPIC,
           known_topics: Iterable[str] | None = KNOWN_TOPICS) -> DataFrame:
    """Non-empty events with the topic they are delivered to; the value is kept byte for byte."""
    return drop_empty(df).select(
        "msg_id", "channel", "partition", "offset",
        destination_topic(F.col("props"), default_topic, known_topics).alias("topic"), "value",
    )


def stage_stats(inputs: DataFrame, outputs: DataFrame, value: str, output: str) -> DataFrame:
    """Records and bytes into and out of a stage, in one pass over the stage's rows.

    ``inputs`` and ``outputs`` are the same rows before and after the stage
    (``outputs`` carries both ``value`` and ``output``).  Empty inputs count
    as input only.
    """
    return outputs.agg(
        F.count(F.col(value)).alias("records_in"),
        F.coalesce(F.sum(F.octet_length(value)), F.lit(0)).cast("bigint").alias("bytes_in"),
        F.count_if(F.col(output).isNotNull() & (F.octet_length(value) > 0)).alias("records_out"),
        F.coalesce(
            F.sum(F.when(F.octet_length(value) > 0, F.octet_length(output))), F.lit(0)
        ).cast("bigint").alias("bytes_out"),
    )


DELIMITER_ALIASES = {"LF": "\n", "CRLF": "\r\n", "TAB": "\t", "SPACE": " ", "COMMA": ","}


def delimiter(name: str) -> str:
    """A record or field delimiter: an alias (LF, CRLF, TAB, SPACE, COMMA) or the text itself."""
    return DELIMITER_ALIASES.get(name, name)


def apply_named_transform(
    df: DataFrame,
    name: str,
    fn: Callable[[Column], Column],
    record_delim: str = "LF",
    field_delim: str = ",",
    col: str = "body",
) -> DataFrame:
    """Run a user transform and join its records and fields; tag ``serviceName`` in ``props``.

    ``fn`` maps the body column to ``array<array<string>>`` (records of
    fields), built from Spark column functions so it stays in the JVM.  A
    NULL result is a failure and is kept with an ``error`` instead of being
    dropped.
    """
    rd, fd = delimiter(record_delim), delimiter(field_delim)
    records = fn(F.col(col))
    props = F.map_concat(
        F.map_filter(
            F.coalesce(F.col("props"), F.create_map().cast("map<string,string>")),
            lambda k, v: k != "serviceName",
        ),
        F.create_map(F.lit("serviceName"), F.lit(name)),
    )
    return df.withColumn("_records", records).select(
        *[c for c in df.columns if c != "props"],
        F.array_join(F.transform("_records", lambda r: F.array_join(r, fd)), rd).alias("output"),
        props.alias("props"),
        F.when(F.col("_records").isNull(), F.lit(f"transform {name} gave no result")).alias("error"),
    )
