"""Compression of vectors to a few bytes each, with codebooks found by ball k-means.

A vector is cut into equal parts, and every part is replaced by the number of the
nearest entry in the codebook of its position.  Codebooks come from k-means over
all vectors.  The parts of an entry form a ball around it.  Entries whose centres
lie at least twice as far away as the ball reaches can't take any of its parts;
the others are the ball's neighbours.  A part closer to its entry than half the way
to the nearest neighbour lies in the stable core and stays where it is.  Other
parts lie in rings: one in the ring of the k-th neighbour is compared with the
k nearest neighbours and no more.  The results are those of comparing everything.

Balls are drawn anew in every block of vectors, so a round is one pass over the
data, and only sums for each entry leave the tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.sizing import bounded_broadcast
from skein.llm.store import stored
from skein.plans.common import table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Components from this size on count as infinite; below it, distances are exact in doubles.
TOO_LARGE = 2048
#: Vectors handled at once, so that balls have many members.
BLOCK = 1 << 16
#: Widest ring, in neighbours, of each group of parts that are compared together.
RINGS = (8, 32, 128)

_SUMS = "array<struct<part: int, entry: int, members: long, total: array<long>>>"


def scaled(embedding: Column) -> Column:
    """``floor(1024 * x)`` of every component."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def nearest_entries(parts: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``entries`` for every row of ``parts``, ties to the first, and its squared distance.

    ``own`` is the entry whose ball a part is in.  All values are whole numbers.
    """
    norms = (entries**2).sum(1)
    apart = norms[:, None] + norms - 2 * entries @ entries.T
    best, distance = own.copy(), ((parts - entries[own]) ** 2).sum(1)
    members = np.argsort(own, kind="stable")
    bounds = np.searchsorted(own[members], np.arange(len(entries) + 1))
    for ball in np.flatnonzero(np.diff(bounds)):
        rows = members[bounds[ball] : bounds[ball + 1]]
        neighbours = np.argsort(apart[ball], kind="stable")
        # An entry may win, or tie, if it is at most twice as far from the centre as the part is.
        ring = np.searchsorted(apart[ball][neighbours], 4 * distance[rows], "right")
        inner = 1  # the ball's own entry: such parts are in the core
        for outer in (*RINGS, len(entries)):
            there = rows[(ring > inner) & (ring <= outer)]
            if len(there):
                near = np.sort(neighbours[:outer])
                x = parts[there]
                to = (x**2).sum(1)[:, None] + norms[near] - 2 * x @ entries[near].T
                first = to.argmin(1)
                best[there], distance[there] = near[first], to[np.arange(len(there)), first]
            inner = max(inner, outer)
    return best, distance


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _assign(codebooks: np.ndarray):
    """Assign blocks of vectors to ``codebooks`` (position, entry, component); each block's sums go with its first row."""
    count, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                yield assigned(pa.Table.from_batches(held))
                held = []
        if sum(b.num_rows for b in held):
            yield assigned(pa.Table.from_batches(held))

    def assigned(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        vectors = _matrix(rows["v"].chunk(0), count * width)
        codes = _matrix(rows["codes"].chunk(0), count).astype(np.int64)
        error = np.zeros(len(vectors))
        sums = []
        for part in range(count):
            own = np.ascontiguousarray(vectors[:, part * width : (part + 1) * width])
            codes[:, part], distance = nearest_entries(own, codes[:, part], codebooks[part])
            error += distance
            members = np.bincount(codes[:, part], minlength=entries)
            order = np.argsort(codes[:, part], kind="stable")
            used = np.flatnonzero(members)
            totals = np.add.reduceat(own[order], (np.cumsum(members) - members)[used])
            sums += [
                {"part": part, "entry": e, "members": members[e], "total": t} for e, t in zip(used, totals.astype(np.int64))
            ]
        kind = pa.list_(pa.struct([("part", pa.int32()), ("entry", pa.int32()), ("members", pa.int64()), ("total", pa.list_(pa.int64()))]))
        first = pa.array([sums] + [None] * (len(vectors) - 1), kind)
        flat = pa.array(codes.ravel().astype(np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * count), flat)
        return pa.RecordBatch.from_arrays(
            [rows["vec_id"].chunk(0), rows["label"].chunk(0), rows["v"].chunk(0), lists, pa.array(error.astype(np.int64)), first],
            ["vec_id", "label", "v", "codes", "error", "sums"],
        )

    return run


def _moved(codebooks: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    sums = assigned.where(F.col("sums").isNotNull()).select(F.inline("sums"))
    totals = sums.select("part", "entry", "members", F.posexplode("total").alias("place", "total")).groupBy(
        "part", "entry", "place"
    ).agg(F.sum("total").alias("total"), F.sum("members").alias("members")).toPandas()  # as many rows as the codebooks have numbers
    moved = codebooks.copy()
    moved[totals.part, totals.entry, totals.place] = totals.total // totals.members
    return moved


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, codes, error)`` for ``vectors(vec_id, embedding, label)``, and the codebooks.

    ``codes`` holds the number of the nearest entry for each of ``parts`` equal
    parts, ``error`` the squared distance to these entries, of components times
    1,024.  Codebooks have the shape (part, entry, component) and start with the
    vectors of the ``entries`` smallest vec_ids, ties by the vector; fewer vectors
    give fewer entries.

    Rows take no part when the vector is NULL or empty, or a component is NULL,
    NaN, infinite or at least 2,048 in size.  Rows with a NULL vec_id take part but
    start no entry unless others are missing.  Repeated rows count each time.  Shorter vectors count
    as filled up with zeros, as do widths that ``parts`` doesn't divide.  Without
    vectors the result is empty, and so are the codebooks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE))
    usable = stored(
        vectors.where((F.size("embedding") > 0) & finite).select(
            "vec_id", "label", scaled(F.col("embedding")).alias("v"), F.array_repeat(F.lit(0), parts).alias("codes")
        ),
        "scaled-vectors",
    )
    longest = usable.agg(F.max(F.size("v"))).first()[0] or 0
    width = math.ceil(longest / parts)
    start = usable.orderBy(F.col("vec_id").asc_nulls_last(), "v").select("v").limit(entries).collect()
    codebooks = np.zeros((len(start), parts * width))
    for entry, (v,) in enumerate(start):
        codebooks[entry, : len(v)] = v
    codebooks = codebooks.reshape(len(start), parts, width).transpose(1, 0, 2)
    kinds = usable.schema
    result = f"vec_id {kinds['vec_id'].dataType.simpleString()}, label {kinds['label'].dataType.simpleString()}, v array<int>, codes array<int>, error long, sums {_SUMS}"
    assigned = usable
    for _ in range(rounds):
        assigned = stored(assigned.select("vec_id", "label", "v", "codes").mapInArrow(_assign(codebooks), result), "assigned-vectors")
        codebooks = _moved(codebooks, assigned)
    last = assigned.select("vec_id", "label", "v", "codes").mapInArrow(_assign(codebooks), result)
    return stored(last.select("vec_id", "label", "codes", "error"), "vector-codes"), codebooks.astype(np.int64)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all vectors, the error of each label, and a checksum of the codebooks."""
    coded, codebooks = compress(table(spark, data_dir, "embeddings"))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    joined = coded.alias("v").join(bounded_broadcast(labels).alias("l"), F.col("v.label").eqNullSafe(F.col("l.label")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
