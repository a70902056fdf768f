"""Toxicity scores from a linear model over character n-grams, scaled by naive Bayes log-count ratios.

Features are the n-grams of each whole text, hashed into a fixed number of
cells and counted once per text.  The model learns from a bounded sample of the
labelled rows, chosen by their ids before any text is read: it counts the cells
of both classes there and fits weights by logistic regression, using the cells
whose log-count ratio separates the classes best.  Scores are then shifted so that
the threshold lies where rows kept back from the fit are told apart best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import text as T
from skein.llm.store import stored
from skein.plans.common import table

#: Lengths of the n-grams, in bytes of the lower-cased text with runs of other characters as one space.
LENGTHS = (4, 5, 6)
CELLS = 1 << 18
FEATURES = 1024
#: Labelled rows to learn from: those with the lowest hashes of their ids, per class.
SAMPLE_PER_CLASS = 8000
THRESHOLD = 0.7
#: Parts of the sample that are kept back in turn to place the threshold.
FOLDS = 3
#: How many missed toxic texts, as a share of theirs, weigh as much as the same share of clean texts taken for toxic.
FALSE_ALARM = 2

_SEPARATORS = bytes(b for b in range(128) if not (65 <= b <= 90 or 97 <= b <= 122))


@dataclass(frozen=True)
class Model:
    """Weights of the chosen cells; a text's score is the logistic of their sum and the bias."""

    cells: np.ndarray
    weights: np.ndarray
    bias: float


def _cells(raw: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the cells of all n-grams that stay within one row, and the row of each."""
    codes = T.byte_table(_SEPARATORS)[raw]
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0  # of several separators the first stays
    keep[at[:-1][at[:-1] < len(codes)]] = True
    codes = codes[keep].astype(np.uint64)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[keep]
    for n in LENGTHS:
        count = len(codes) - n + 1
        if count <= 0:
            continue
        packed = codes[:count].copy()
        for k in range(1, n):
            packed <<= np.uint64(8)
            packed |= codes[k : k + count]
        inside = row[:count] == row[n - 1 :]
        cell = (packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CELLS.bit_length() + 1)
        yield cell.astype(np.int32)[inside], row[:count][inside]


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows of each label have each cell, over all rows of the task."""
    counts, rows_of = np.zeros((2, CELLS), np.int64), np.zeros(2, np.int64)
    for rows, raw, at in T.blocks(batches, "text"):
        label = rows.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
        rows_of += np.bincount(label, minlength=2)
        for cell, row in _cells(raw, at):
            own = T.distinct(row * CELLS + cell)
            own = label[own // CELLS] * CELLS + own % CELLS
            counts += np.bincount(own, minlength=2 * CELLS).reshape(2, CELLS)
    for y in (0, 1):
        used = np.flatnonzero(counts[y])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int32()), pa.array(np.full(len(used) + 1, y), pa.int32()),
             pa.array(np.append(counts[y][used], rows_of[y]))],
            ["cell", "label", "n"],
        )


def _presence(chosen: np.ndarray, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, index in ``chosen``) of each chosen cell that a row has, once each."""
    index = np.full(CELLS, -1, np.int32)
    index[chosen] = np.arange(len(chosen))
    found = [np.zeros(0, np.int64)]
    for cell, row in _cells(raw, at):
        which = index[cell]
        known = which >= 0
        found.append(row[known] * len(chosen) + which[known])
    own = T.distinct(np.concatenate(found))
    return own // len(chosen), own % len(chosen)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; both classes weigh the same."""
    y = y.astype(x.dtype)
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(x.dtype)
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    top = np.ones(x.shape[1], x.dtype)
    for _ in range(20):  # the largest curvature bounds the step
        top = x.T @ (weight * (x @ top))
        scale = np.linalg.norm(top)
        top /= scale or 1.0
    rate = x.dtype.type(1 / (0.25 * scale + penalty))
    w = old = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        ahead = w + x.dtype.type(k / (k + 3)) * (w - old)
        slope = x.T @ (weight * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y)) + x.dtype.type(penalty) * ahead
        old, w = w, ahead - rate * slope
    return w[:-1], float(w[-1])


def _cut(scores: np.ndarray, y: np.ndarray) -> float:
    """Where to part scores so that few of class 1 lie below and few of class 0 above, which count ``FALSE_ALARM`` times."""
    order = np.argsort(scores)
    scores, y = scores[order], y[order]
    below = FALSE_ALARM * np.cumsum(y == 0) / (y == 0).sum() - np.cumsum(y == 1) / (y == 1).sum()
    best = int(below[:-1].argmax())
    return float(scores[best] + scores[best + 1]) / 2


def _fit_to_threshold(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the fit to all rows, with the bias such that the best cut has the score ``THRESHOLD``."""
    weights, bias = _fit(x, y)
    fold = np.arange(len(y)) % FOLDS
    if min(np.bincount(y[fold != k], minlength=2).min() for k in range(FOLDS)) < 1:
        return weights, bias
    kept_back = np.zeros(len(y))
    for k in range(FOLDS):
        w, b = _fit(x[fold != k], y[fold != k])
        kept_back[fold == k] = x[fold == k] @ w + b
    return weights, bias - _cut(kept_back, y) + np.log(THRESHOLD / (1 - THRESHOLD))


def train(labelled: DataFrame) -> Model:
    """Fit a model to ``labelled(text, label)`` with labels 0 and 1, a sample of bounded size.

    With rows of one label only, every text scores near that label; with none, 0.5.
    """
    labelled = stored(labelled.select("text", F.col("label").cast("int").alias("label")), "labelled-texts")
    totals = (
        labelled.mapInArrow(_class_counts, "cell int, label int, n long")
        .groupBy("cell").pivot("label", [0, 1]).agg(F.sum("n")).na.fill(0).toDF("cell", "n0", "n1")
    )
    # One row per cell at most, so its size is bounded by CELLS.
    counts = totals.toArrow().to_pandas().to_numpy()
    rows0, rows1 = counts[counts[:, 0] < 0][0, 1:] if len(counts) else (0, 0)
    counts = counts[counts[:, 0] >= 0]
    if not rows0 or not rows1:
        return Model(np.zeros(1, np.int64), np.zeros(1), 3.0 if rows1 else -3.0 if rows0 else 0.0)
    p, q = (counts[:, 2] + 1) / (rows1 + 2), (counts[:, 1] + 1) / (rows0 + 2)
    ratio = np.log(p / q)
    best = np.argsort(-np.abs(p - q) * np.abs(ratio), kind="stable")[:FEATURES]
    chosen, ratio = counts[best, 0], ratio[best]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, at in T.blocks(batches, "text"):
            row, which = _presence(chosen, raw, at)
            has = np.split(which.astype(np.int32), np.searchsorted(row, np.arange(1, rows.num_rows)))
            yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(has, pa.list_(pa.int32()))], ["label", "has"])

    rows = labelled.mapInArrow(features, "label int, has array<int>").toArrow()
    x = np.zeros((rows.num_rows, len(chosen)), np.float32)
    for i, has in enumerate(rows.column("has").to_pylist()):
        x[i, has] = ratio[has]
    weights, bias = _fit_to_threshold(x, rows.column("label").to_numpy())
    return Model(chosen, weights * ratio, bias)


def score(documents: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add a column (0 to 1, higher: more likely toxic) to ``documents(text)``, which must not have one of that name.

    NULL and empty texts have no features and get the score of the bias.
    """
    names = documents.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, at in T.blocks(batches, "text"):
            row, which = _presence(model.cells, raw, at)
            total = np.bincount(row, model.weights[which], minlength=rows.num_rows) + model.bias
            out = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(out)], [*names, name])

    return documents.mapInArrow(run, f"{fields}, `{name}` double")


def held_out(doc_id: Column) -> Column:
    """True for the third of ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``(text, label)`` of at most ``per_class`` ids of each ``toxic`` label, 0 and 1.

    Rows held out, without label or with another one are left out.  Ids are
    chosen first and are few, so only their texts leave the scan.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    known = known.dropDuplicates(["doc_id"]).join(documents.select("doc_id"), "doc_id", "left_semi")
    first = [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    return documents.select("doc_id", "text").join(F.broadcast(first[0].union(first[1])), "doc_id").select("text", "label")


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``documents(doc_id, text)``."""
    model = train(training_rows(documents, labels))
    # The text goes through the scan beside its id and isn't returned.
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without the rows predicted to be toxic."""
    name = "score"
    while name.lower() in (c.lower() for c in documents.columns):
        name += "_"
    scored = score(documents, train(training_rows(documents, labels)), name)
    return scored.where(F.col(name) < THRESHOLD).select(documents.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
