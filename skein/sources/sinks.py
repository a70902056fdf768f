"""Writers: topic-partitioned files, bulk index files, framed records."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_routed(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write routed events as Parquet files in one folder per ``topic``.

    There is no shuffle: each task sorts its own rows by topic and writes
    one file per topic it holds, so a topic that takes most of the traffic
    is still written by every task in parallel.  Value bytes are unchanged.
    """
    df.sortWithinPartitions("topic").write.mode(mode).partitionBy("topic").parquet(path)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read back topic-partitioned events; ``topic`` comes from the folder names."""
    return spark.read.option("basePath", path).parquet(path)


def write_routed_to_kafka(df: DataFrame, servers: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Send routed events to Kafka, one record per event with no key (needs the Kafka connector).

    A stream is sent continuously, with its offsets in ``checkpoint``; the running
    query is returned.  Delivery with a topic for refused messages and
    without repeats is in :mod:`skein.streaming.delivery`.
    """
    out = df.select("topic", "value")
    if df.isStreaming:
        sink = out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
        return sink.option("checkpointLocation", checkpoint).start()
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None


def bulk_lines(df: DataFrame, index: str, id_col: str) -> DataFrame:
    """Bulk-index text: an action line naming index and id, then the document as JSON, per row.

    The id makes a reload idempotent: indexing the same rows twice leaves
    one document per id.
    """
    return df.select(_bulk_entry(df, index, id_col).alias("value"))


def _bulk_entry(df: DataFrame, index: str, id_col: str) -> Column:
    """The action and the document of a row, on a line each."""
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).cast("string").alias("_id")).alias("index"))
    )
    return F.concat(action, F.lit("\n"), F.to_json(F.struct(*df.columns)))


def write_search_index(df: DataFrame, index: str, id_col: str, path: str) -> None:
    """Write bulk-index files (NDJSON) for a search index loader."""
    bulk_lines(df, index, id_col).write.text(path)


def post_search_index(
    df: DataFrame,
    index: str,
    id_col: str,
    post: Callable[[str], Iterable[tuple[str, bool, str | None]]],
    batch_rows: int = 1000,
) -> DataFrame:
    """Send documents to a search index in bulk requests, one partition at a time.

    ``post`` receives one bulk request body and returns ``(id, ok, error)``
    per document; it is created by the caller (an HTTP client bound to the
    index).  Returns one row per document with its outcome, so failures are
    reported instead of ignored.
    """
    lines = df.select(F.col(id_col).cast("string").alias("_id"), _bulk_entry(df, index, id_col).alias("value"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for start in range(0, len(b), batch_rows):
                chunk = b.iloc[start:start + batch_rows]
                body = "\n".join(chunk["value"]) + "\n"
                results = list(post(body))
                yield pd.DataFrame(results, columns=["doc_id", "ok", "error"])

    return lines.mapInPandas(run, "doc_id string, ok boolean, error string")
