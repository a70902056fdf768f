"""Documents linked by the Jaccard similarity of their word shingles, and their connected components.

The join works on groups: documents with the same set of shingles are one
class, and classes with the same size and the same prefix (their lowest
shingle hashes) are one group.  Group pairs that share enough of their
prefixes are expanded to members, and members are verified on their whole
shingle sets.

A linked pair shares at least ``COMMON`` of the ``PREFIX`` lowest hashes all but
certainly: at a similarity of exactly 0.8 a pair is overlooked with a
probability below one in 10**8, and far less above it.  Small sets are compared
in full.  So two groups can only be linked if they share one of the rarest
``PREFIX - COMMON + 1`` hashes of their prefixes.

No list of groups that share a hash is ever paired with itself.  Each list has a
pivot, its most central member, and all others are compared with that.  When a
set ``a`` is similar enough to ``b`` but not to the pivot ``p``, then ``a`` and ``b``
differ from ``p`` in some of the same shingles: otherwise ``a & b <= p <= a | b``, and
``p`` would be at least as similar to ``a`` as ``b`` is.  So what is left to find is
found by joining on shared differences from the pivot, of which a linked pair
needs so many that large families of near copies yield few candidates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm import text as T
from skein.llm.components import components
from skein.llm.store import stored
from skein.plans.common import table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
PREFIX = 48
#: Least common hashes in the prefixes of a linked pair of large sets.
COMMON = 19

DIFFERENCES = "pivot long, a long, part long, near boolean, n long, n_apart long, at long, h long"

_SEPARATORS = bytes([32, *range(9, 14)])


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[object, np.ndarray]]:
    """The id of each row with the sorted distinct hashes of its shingles."""
    lower = T.byte_table(_SEPARATORS)
    for rows, raw, at in T.blocks(batches, "text"):
        hashes, first = T.words(raw, at, lower)
        shingles = (T.grams(hashes, size) >> np.uint64(1)).astype(np.int64)
        for row, doc_id in enumerate(rows.column("doc_id").to_pylist()):
            start, end = first[row], first[row + 1]
            if end - start >= size:
                yield doc_id, T.distinct(shingles[start : end - size + 1])
            elif end > start:
                yield doc_id, (T.grams(hashes[start:end], int(end - start)) >> np.uint64(1)).astype(np.int64)
            else:
                yield doc_id, np.zeros(0, np.int64)


def _class_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketches(size: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc_id, s in _shingle_sets(batches, size):
            rows.append((doc_id, len(s), _class_id(s) if len(s) else None, s[:prefix]))
            if len(rows) == 5000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    def _batch(rows: list) -> pa.RecordBatch:
        ids, sizes, classes, heads = zip(*rows)
        offsets = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(heads), pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), lists],
            ["doc_id", "n_shingles", "class_id", "prefix"],
        )

    return run


def _sets(size: int):
    """The class and the whole set of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for _, s in _shingle_sets(batches, size):
            rows.append((_class_id(s), s.tobytes()))
            held += s.nbytes
            if held > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["class_id", "shingles"])
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["class_id", "shingles"])

    return run


def _differences(percent: int):
    """What sets the rows ``(pivot, a, part, of_pivot, of_a)`` apart: shingles the pivot lacks, then those only it has.

    Only as many as a pair needs to meet in one of them.  A row without a
    shingle stands for a set that is similar enough to the pivot.
    """
    t = percent / 100
    apart = (1 - t) / (1 + t)  # most differences of a linked pair, for each shingle of both sets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                p, s = np.frombuffer(row["of_pivot"], np.int64), np.frombuffer(row["of_a"], np.int64)
                added, removed = np.setdiff1d(s, p, True), np.setdiff1d(p, s, True)
                n = len(added) + len(removed)
                both = len(s) - len(added)
                near = 100 * both >= percent * (len(s) + len(removed))
                least = n - (1 - t) / t * len(s)
                if near:
                    least = max(least, (n + apart * (len(p) - len(s))) / 2)
                keep = n - max(1, math.ceil(least - 1e-6)) + 1
                h = np.concatenate([added, removed])[: max(0, keep)]
                size = len(h) + near
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(size, row[c])) for c in ("pivot", "a", "part")), pa.array(np.full(size, near)),
                     pa.array(np.full(size, len(s))), pa.array(np.full(size, n)), pa.array(np.arange(size)),
                     pa.array([*h.tolist(), *[None] * near], pa.int64())],
                    ["pivot", "a", "part", "near", "n", "n_apart", "at", "h"],
                )

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a, b):
        import pandas as pd

        out = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(a, b)):
            x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
            both = len(x) + len(y) - len(T.distinct(np.concatenate([x, y])))
            out[i] = 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series(out)

    return (
        pairs.join(sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .where(similar("of_a", "of_b")).select("a", "b")
    )


def _from_pivots(families: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What sets the members of ``families(group_id, pivot)`` apart from their pivots."""
    members = families.join(classes, "group_id").where("pivot != class_id").select("pivot", F.col("class_id").alias("a"), "part")
    return stored(
        members.join(sets.select(F.col("class_id").alias("pivot"), F.col("shingles").alias("of_pivot")), "pivot")
        .join(sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .select("pivot", "a", "part", "of_pivot", "of_a").mapInArrow(_differences(percent), DIFFERENCES),
        "differences",
    )


def similar_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, class_id)`` for every row of ``documents(doc_id, text)``.

    Words are runs without white space, A-Z in lower case.  A document's set
    holds its distinct shingles of ``shingle_words`` words, or its whole word
    sequence when it has fewer.  Two documents are linked when ``100 *
    |intersection| >= percent * |union|``; ``component_id`` is the smallest
    doc_id reachable by links.  ``class_id`` is equal for equal sets.

    Rows without words (NULL or blank texts) have an empty set, no class, and
    are in a component of their own.  Repeated rows give repeated results; a
    row whose doc_id is NULL takes part and never names a component.  An empty
    table gives an empty result; other columns are ignored.  ``percent`` must be
    80 or more, for which the prefixes are long enough.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent must be from 80 to 100, not {percent}")
    docs = documents.select("doc_id", "text")
    rows = stored(
        docs.mapInArrow(
            _sketches(shingle_words, PREFIX),
            "doc_id long, n_shingles long, class_id long, prefix array<long>",
        ),
        "shingle-prefixes",
    )
    classes = (
        rows.where("class_id is not null").groupBy("class_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    )
    grouped = stored(
        classes.withColumn("group_id", F.xxhash64("n", "prefix")), "shingle-classes"
    )
    groups = grouped.groupBy("group_id").agg(
        F.min("class_id").alias("head"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
        F.count("*").alias("members"),
    )

    # Shingles that two or more groups have in their prefixes.
    keys = groups.select("group_id", "head", "n", "members", F.explode("prefix").alias("h"))
    counts = stored(keys.groupBy("h").agg(F.count("*").alias("df")).where("df > 1"), "shingle-counts")
    shared = stored(keys.join(counts, "h"), "shared-shingles")
    weight = shared.groupBy("group_id").agg(F.count("*").alias("n_shared"), F.sum("df").alias("centrality"))
    whole = F.col("n") <= PREFIX * percent // 100  # so is the prefix of any partner
    least = F.when(whole, F.ceil(F.col("n") * percent / 100)).otherwise(COMMON)
    rarity = F.row_number().over(Window.partitionBy("group_id").orderBy("df", "h"))
    linked = stored(
        shared.join(weight, "group_id").withColumn("place", rarity)
        .where(F.col("place") <= F.col("n_shared") - least + 1)
        .select("h", "group_id", "head", "centrality"),
        "linking-shingles",
    )

    # Whole sets of the classes that can have a partner.
    alone = stored(
        groups.where("members > 1").select("group_id").union(linked.select("group_id")).distinct(),
        "open-groups",
    )
    wanted = grouped.join(alone, "group_id", "left_semi").select("class_id", "doc_id")
    # Classes whose texts all lack an id are found among the texts without one.
    named = docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    if not wanted.where("doc_id is null").isEmpty():
        named = named.union(docs.where("doc_id is null"))
    sets = stored(
        named.mapInArrow(_sets(shingle_words), "class_id long, shingles binary").dropDuplicates(["class_id"]),
        "shingle-sets",
    )

    # First every class with the head of its group, and every group with the most central one near it.
    centre = linked.groupBy("h").agg(F.max(F.struct("centrality", "head")).alias("c")).select("h", "c.head")
    near = (
        linked.select("h", F.col("head").alias("a")).join(centre.withColumnRenamed("head", "b"), "h").where("a != b")
        .groupBy("a", "b").count()
        .groupBy("a").agg(F.max(F.struct("count", "b")).alias("c")).select("a", F.col("c.b").alias("b"))
    )
    heads = grouped.join(groups.select("group_id", "head"), "group_id").where("class_id != head").select(
        F.col("class_id").alias("a"), F.col("head").alias("b")
    )
    links = stored(_verified(heads.union(near), sets, percent), "links")
    parts = components(links)

    # Then the members of groups that are still apart, by what sets them apart from their pivots.
    labelled = stored(
        grouped.join(alone, "group_id", "left_semi").join(parts, F.col("class_id") == parts.id, "left")
        .select("group_id", "class_id", F.coalesce("component_id", "class_id").alias("part")),
        "group-members",
    )
    of_group = labelled.groupBy("group_id").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    # Any member of a family will do as its pivot; the most central one around keeps the differences few.
    pivots = linked.groupBy("h").agg(F.max(F.struct("centrality", "head")).alias("c"))
    central = (
        linked.join(pivots, "h").groupBy(F.col("head").alias("local")).agg(F.max("c").alias("c")).select("local", F.col("c.head").alias("pivot"))
    )
    open_lists = (
        linked.join(of_group, "group_id").groupBy("h")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max(F.struct("centrality", "head")).alias("c"))
        .where("low != high").select("h", F.col("c.head").alias("local")).join(central, "local")
    )
    within = of_group.where("low != high").join(groups, "group_id").select("group_id", F.col("head").alias("pivot"))
    families = linked.join(open_lists, "h").select("group_id", "pivot").union(within).distinct()
    first = _from_pivots(families, labelled, sets, percent)
    # What most members have and their pivot lacks speaks for another pivot: the member with most of that and least else.
    seen = first.where("h is not null")
    spread = seen.groupBy("pivot", "h").agg(F.count("*").alias("df"))
    size = families.join(labelled, "group_id").groupBy("pivot").agg(F.count("*").alias("members"))
    score = seen.join(spread, ["pivot", "h"]).join(size, "pivot").groupBy("pivot", "a").agg(
        F.sum(F.col("members") - 2 * F.col("df")).alias("score")
    )
    better = stored(
        score.groupBy("pivot").agg(F.min(F.struct("score", "a")).alias("c")).where("c.score < 0")
        .select("pivot", F.col("c.a").alias("medoid")),
        "better-pivots",
    )
    moved = families.join(better, "pivot").select("group_id", F.col("medoid").alias("pivot")).distinct()
    differences = first.join(better, "pivot", "left_anti").unionByName(_from_pivots(moved, labelled, sets, percent))
    to_pivots = first.unionByName(differences).where("h is null").select("a", F.col("pivot").alias("b"))
    meeting = (
        differences.where("h is not null").groupBy("pivot", "h")
        .agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min("near").alias("near"))
        .where("low != high and not near").select("pivot", "h")
    )
    side = stored(differences.join(meeting, ["pivot", "h"]), "meeting-differences")
    # A linked pair has at least this many differences from the pivot in common, all at or after the first.
    needed = f"(x.n_apart + y.n_apart - {(100 - percent) / (100 + percent)!r} * (x.n + y.n)) / 2 - 1e-6"
    rest = (
        side.where("not near").alias("x").join(
            side.alias("y"),
            F.expr(
                "x.pivot = y.pivot and x.h = y.h and x.part != y.part and (y.near or x.a < y.a)"
                f" and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
                f" and least(x.n_apart - x.at, y.n_apart - y.at) >= {needed}"
            ),
        )
        .select("x.a", F.col("y.a").alias("b")).distinct()
    )
    late = stored(_verified(rest, sets, percent), "links")
    whole = components(links.union(to_pivots).union(late))

    named = rows.join(whole, F.col("class_id") == whole.id, "left").select(
        "doc_id", "n_shingles", "class_id", F.coalesce("component_id", "class_id").alias("part")
    )
    smallest = named.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "class_id"
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each component of :func:`similar_documents`: the one it is named after.

    Among repeated rows of that doc_id one stays.  Rows without words and rows
    whose doc_id is NULL all stay.
    """
    others = similar_documents(documents).where("component_id != doc_id").select("doc_id").distinct()
    kept = documents.join(others, "doc_id", "left_anti").select(documents.columns)
    copy = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1))
    return (
        kept.withColumn("_copy", F.row_number().over(copy))
        .where("_copy = 1 or doc_id is null or text is null").drop("_copy")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_documents(table(spark, data_dir, "documents"))
