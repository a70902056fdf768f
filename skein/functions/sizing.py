"""Size checks that guard broadcast joins.

A side is broadcast only after counting it under an explicit row bound;
anything larger is joined with a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound for lookup tables (allow-lists, code dictionaries, table lists,
# schema versions).  A few hundred thousand narrow rows fit easily in every
# executor's memory.
MAX_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df
