"""Topic readers.  The Kafka connector must be on the cluster's classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.envelope import kafka_bytes_events


def read_kafka_bytes(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A stream of byte events, one per record value, with topic, partition, offset and time.

    Offsets are tracked by the query's checkpoint, not by consumer
    auto-commit, so a restart neither skips nor repeats a record.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "earliest"))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_bytes_events(reader.load())


def read_kafka_text(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """As :func:`read_kafka_bytes`, with the value decoded as UTF-8 text (invalid bytes replaced)."""
    df = read_kafka_bytes(spark, servers, topic, **options)
    return df.withColumn("value", F.make_valid_utf8(F.col("value").cast("string")))
