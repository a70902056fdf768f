"""Shared helpers for jobs: table loading and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skein.session import ensure_importable


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    ensure_importable(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs write intermediate tables, stream checkpoints and file outputs under
    this folder so that every executor sees them and a lost executor can be
    replaced without losing work.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder shared by the cluster"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``out_dir`` when given, else under the checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/skein/{job}/{uuid.uuid4().hex}"
