"""A training corpus from raw documents: filtered, deduplicated, decontaminated, mixed and tokenised.

Each stage takes the documents that the one before it kept; ``data_dir`` holds
the other tables (labels and benchmark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.llm.decontamination import without_contaminated
from skein.llm.mixing import mixed
from skein.llm.similarity_join import keep_one_of_each
from skein.llm.store import stored
from skein.llm.token_files import token_index
from skein.llm.toxicity import without_toxic
from skein.plans.common import table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed(docs, table(spark, data_dir, "labels"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return token_index(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
    ("token files", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's output is written and read back before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
