"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once, as the output of a one-row generator.

    The optimizer pushes a filter below the projections that define the
    columns it tests, inlining their expressions into the filter; for a
    heavy decode (an attribute walk, a tokenizer) that computes the decode
    once for the filter and again for the output.  A filter on a
    generator's output cannot move below the generator, so filters written
    after this step test the already computed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
