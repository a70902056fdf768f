"""Outages: periods in which a receiver keeps losing messages, from a stream of its loss counters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

_ROW = StructType([
    StructField("receiver", StringType()), StructField("started", LongType()), StructField("ended", LongType()),
    StructField("samples", LongType()), StructField("lost", LongType()), StructField("over", BooleanType()),
])
#: Times and summed counters of the samples that may still matter; ``settled`` if earlier ones were left behind.
_SAMPLES = StructType([
    StructField("at", ArrayType(LongType())), StructField("total", ArrayType(LongType())), StructField("settled", BooleanType()),
])


def _deltas(total: np.ndarray, settled: bool) -> np.ndarray:
    """New losses at each sample; a counter that falls was reset and adds none."""
    deltas = np.maximum(np.diff(total, prepend=0), 0)
    if settled:
        deltas[:1] = 0
    return deltas


def outages_of(at: np.ndarray, total: np.ndarray, settled: bool) -> dict[int, tuple[int, int, int, bool]]:
    """End, number of samples, losses and whether it is over for each outage, by its start."""
    deltas = _deltas(total, settled)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], deltas > 0, [False]])))
    return {
        int(at[a]): (int(at[b - 1]), int(b - a), int(deltas[a:b].sum()), b < len(at)) for a, b in zip(edges[::2], edges[1::2])
    }


def loss_outages(samples: DataFrame, lateness: int | None = None) -> DataFrame:
    """Changed outages of each receiver in the stream ``samples(receiver, transport, ts, lost)``.

    Columns: receiver, started_at, ended_at, samples, lost, over.  A sample that
    comes late is put in its place, which may change, join or split outages; the latest
    row for a receiver and ``started_at`` counts, and one with ``samples`` 0
    takes an outage back.  The counters of all transports at one time are summed.

    The state holds each receiver's samples.  With ``lateness`` (seconds), it lets
    go of those that lie further back than that from the newest one, up to the last
    outage; samples from before then are ignored if they still come.
    """

    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        at, total, settled = state.get if state.exists else ([], [], False)
        before = outages_of(np.array(at, np.int64), np.array(total, np.int64), settled)
        new = pd.concat(batches).groupby("at")["lost"].sum()
        if settled:
            new = new[new.index > at[0]]
        merged = pd.concat([pd.Series(total, at, "int64"), new.astype("int64")]).groupby(level=0).sum()
        at, total = merged.index.to_numpy(np.int64), merged.to_numpy(np.int64)
        now = outages_of(at, total, settled)
        if lateness is not None and len(at):
            quiet = np.flatnonzero((_deltas(total, settled) == 0) & (at < at[-1] - lateness * 1_000_000))
            if len(quiet):
                at, total, settled = at[quiet[-1] :], total[quiet[-1] :], True
        state.update((at.tolist(), total.tolist(), settled))
        changed = [(*key, start, *row) for start, row in now.items() if before.get(start) != row]
        changed += [(*key, start, start, 0, 0, True) for start in before.keys() - now.keys()]
        yield pd.DataFrame(changed, columns=_ROW.names)

    counters = samples.select("receiver", F.unix_micros("ts").alias("at"), F.coalesce("lost", F.lit(0)).alias("lost"))
    found = counters.groupBy("receiver").applyInPandasWithState(run, _ROW, _SAMPLES, "update", GroupStateTimeout.NoTimeout)
    return found.select(
        "receiver", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        "samples", "lost", "over",
    )
