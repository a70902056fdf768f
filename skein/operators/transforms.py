"""User code over events: an open, apply, close cycle per partition, batched through Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class EventProcessor:
    """User code run over the events of one partition.

    ``open`` runs once before the first event (connections, lookups),
    ``apply`` once per event and may return no rows, ``close`` once after
    the last event and may return final rows.
    """

    def open(self) -> None:
        return None

    def apply(self, event: dict) -> Iterable[tuple]:
        return ()

    def close(self) -> Iterable[tuple]:
        return ()


def flat_map_events(
    df: DataFrame, processor: Callable[[], EventProcessor], schema: StructType | str
) -> DataFrame:
    """Run a processor over every partition with ``mapInPandas``; works on batch and streaming input."""
    out_schema = schema if isinstance(schema, StructType) else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = out_schema.fieldNames() if out_schema is not None else None
        proc = processor()
        proc.open()
        for b in batches:
            rows = []
            for event in b.to_dict("records"):
                rows.extend(proc.apply(event))
            yield pd.DataFrame(rows, columns=names)
        yield pd.DataFrame(list(proc.close()), columns=names)

    return df.mapInPandas(run, schema)
