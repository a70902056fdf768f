"""Traffic incidents followed across the polls of their endpoints."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from skein.functions.xmltools import parse

_LIST = ArrayType(StructType([
    StructField("incident_id", LongType()), StructField("road", StringType()),
    StructField("severity", IntegerType()), StructField("description", StringType()),
]))
_WHOLE = re.compile(r"-?[0-9]{1,19}")


def _whole(text: str | None, bits: int) -> int | None:
    if text is None or not _WHOLE.fullmatch(text):
        return None
    return n if -(1 << bits - 1) <= (n := int(text)) < 1 << bits - 1 else None


@pandas_udf(_LIST)
def incident_list(bodies: pd.Series) -> pd.Series:
    """The incidents of each list document, the last one per id; NULL for any other text."""

    def one(text: str | None) -> list | None:
        root = parse(text)
        if root is None or root.tag != "incidents":
            return None
        found = {}
        for item in root.findall("incident"):
            number = _whole(item.get("id"), 64)
            if number is not None:
                road, severity, text = (
                    None if (e := item.find(tag)) is None else "".join(e.itertext()) for tag in ("road", "severity", "desc")
                )
                found[number] = (number, road, _whole(severity, 32), text)
        return list(found.values())

    return bodies.map(one)


def incident_history(fetches: DataFrame) -> DataFrame:
    """One row per url and incident: its latest details, when it was seen, and whether the latest list has it.

    Successful fetches of an ``<incidents>`` document are lists, ordered by
    time, attempt and body; an empty list ends the incidents before it.
    Bodies are only shuffled to tell apart lists of the same time and attempt;
    from then on a list's place is three short values.
    """
    lists = (
        fetches.where((F.col("status") == 200) & F.col("body").contains("incidents"))
        .select(
            "url", "fetched_at", "attempt", "body",
            F.dense_rank().over(Window.partitionBy("url", "fetched_at", "attempt").orderBy("body")).alias("tie"),
        )
        .select("url", F.struct("fetched_at", "attempt", "tie").alias("place"), incident_list("body").alias("incidents"))
        .where(F.col("incidents").isNotNull())
    )
    # An empty list keeps one row without an incident, so one pass gives the latest list and the incidents.
    seen = lists.select("url", "place", F.explode_outer("incidents").alias("i"))
    per_incident = seen.groupBy("url", "i.incident_id").agg(
        F.max("place").alias("latest"), F.max_by("i", "place").alias("i"),
        F.min("place.fetched_at").alias("first_seen"), F.max("place.fetched_at").alias("last_seen"),
        F.count_distinct("place.fetched_at").alias("polls"),
    )
    newest = per_incident.groupBy(F.col("url").alias("_url")).agg(F.max("latest").alias("newest"))
    return (
        per_incident.where(F.col("incident_id").isNotNull())
        .join(newest, F.col("url").eqNullSafe(F.col("_url")))
        .select(
            "url", "incident_id", "i.road", "i.severity", "i.description", "first_seen", "last_seen", "polls",
            (F.col("latest") == F.col("newest")).alias("active"),
        )
    )
