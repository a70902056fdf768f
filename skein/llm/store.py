"""Intermediate tables that outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skein.plans.common import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
