"""The times at which something is due on a fixed period, as a stream that resumes where it stopped."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Groups of keys that :func:`due` plans apart; each time comes once for every group.
GROUPS = 64


class DueTimes(DataSource):
    """Every multiple of ``period`` seconds since the epoch, from ``first`` to ``last``, once for each of ``groups`` groups.

    Offsets count periods, so a query that was stopped gets the times it missed.
    Without ``first`` the stream starts with the current period.  Without ``last``
    times come as the clock reaches them; with it, all times up to it come at once.
    """

    @classmethod
    def name(cls) -> str:
        return "due_times"

    def schema(self) -> str:
        return "due_group int, due_s long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _DueTimesReader({k.lower(): int(v) for k, v in self.options.items()})


class _DueTimesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, int]):
        self.period, self.groups = options["period"], options["groups"]
        self.first, self.last = options.get("first"), options.get("last")

    def initialOffset(self) -> dict:
        """The number of the first period that starts at ``first`` or later."""
        return {"period": -(-self.first // self.period) if self.first is not None else int(time.time()) // self.period}

    def latestOffset(self) -> dict:
        until = int(time.time()) if self.last is None else self.last
        return {"period": max(until // self.period + 1, self.initialOffset()["period"])}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [InputPartition((start["period"], end["period"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for number in range(*partition.value):
            for group in range(self.groups):
                yield group, number * self.period


def due(
    spark: SparkSession, keys: DataFrame, key: str, period: int, first: int | None = None, last: int | None = None
) -> DataFrame:
    """A stream of the rows of ``keys`` with ``due_at``, every ``period`` seconds from ``first`` to ``last`` (epoch seconds).

    The times are joined to groups of keys, by the hash of the column ``key``,
    so that any number of keys is spread over the cluster.
    """
    spark.dataSource.register(DueTimes)
    limits = {name: value for name, value in (("first", first), ("last", last)) if value is not None}
    times = spark.readStream.format("due_times").options(period=period, groups=GROUPS, **limits).load()
    grouped = keys.withColumn("due_group", F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int"))
    return times.join(grouped, "due_group").withColumn("due_at", F.timestamp_seconds("due_s")).drop("due_group", "due_s")
