"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every end of a link in ``links(a, b)``; the component is its smallest id.

    Every round gives each id the smallest label next to it, then the label
    of that label, so chains shrink by half or more.  Minima are combined
    before the shuffle, so an id with very many links is no burden.  No links
    give no rows.
    """
    both = stored(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a != b").distinct(), "links"
    )
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.id)
            .groupBy("a").agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, labels.id == near.a).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        up = labels.select(F.col("id").alias("label"), F.col("label").alias("above"))
        after = stored(
            lower.join(up, "label", "left").select("id", "old", F.least("label", "above").alias("label")), "labels"
        )
        labels = after.select("id", "label")
        if after.where("label != old").isEmpty():
            return labels.select("id", F.col("label").alias("component_id"))
