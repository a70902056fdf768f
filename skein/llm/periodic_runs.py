"""Stretches of words that repeat themselves, such as a sentence written over and over.

A run is a stretch of words in which words ``period`` apart are the same, at
least two periods long, which no neighbouring word continues.  Squares, two
equal halves side by side, are caught as a text grows: every completed block of
2**k words gets a catcher, which compares the last 2**k words with its own as
words are appended.  A run holds a whole block of a size that fits its period,
and that block comes again one period later.  The comparison then goes on to both
sides until words differ, which merges all squares of a run.

Texts are handled many at a time: one array operation stands for the
comparisons of all catchers at one distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.text import blocks, mix, prefix_hashes, span_hashes, words

MIN_LENGTH = 12

_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[0] = 255  # no byte of UTF-8, as 0 stands for what separates words
_WORD_BYTES[list(b" \t\n\v\f\r")] = 0

_RUN = "struct<start: long, length: long, period: long>"


def _agreeing(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on agree, at most ``most``, going forward or (step -1) backward."""
    low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
    while (low < high).any():
        middle = (low + high + 1) // 2
        if step > 0:
            same = span_hashes(sums, a, a + middle) == span_hashes(sums, b, b + middle)
        else:
            same = span_hashes(sums, a - middle, a) == span_hashes(sums, b - middle, b)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def caught_runs(codes: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``min_length`` items, by start and period.

    ``codes`` are hashes of the items, and no run is longer than ``longest``.
    """
    n = len(codes)
    sums = prefix_hashes(codes)
    found = [np.zeros((0, 2), np.int64)]
    size, grams = 0, codes
    # A run of period p has max(p, min_length - p) successive items that come again p later, so a whole
    # block of 2**k items if that is 2**(k + 1) - 1 or more.  Sizes only fall for periods below min_length / 2.
    for period in sorted(range(1, longest // 2 + 1), key=lambda p: (max(p, min_length - p) + 1).bit_length()):
        fitting = 1 << ((max(period, min_length - period) + 1).bit_length() - 2)
        if fitting != size:
            size = fitting
            at = np.arange(n - size + 1)
            grams = span_hashes(sums, at, at + size)
            catchers = grams[::size].copy()
        appended = grams[period::size]
        hits = np.flatnonzero(catchers[: len(appended)] == appended)
        if len(hits):
            # A catcher that goes on where the one before it has matched adds no run.
            hits = hits[np.append(True, np.diff(hits) > 1)]
            found.append(np.stack([hits * size, np.full(len(hits), period)], 1))
    at, period = np.concatenate(found).T
    before = _agreeing(sums, at, at + period, at, -1)
    after = _agreeing(sums, at, at + period, n - at - period, 1)
    start, length = at - before, before + after + period
    kept = length >= np.maximum(min_length, 2 * period)
    start, length, period = start[kept], length[kept], period[kept]
    # A run also matches at multiples of its period, over the same stretch: keep the smallest.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, at in blocks(batches, "text"):
            hashes, first = words(raw, at, _WORD_BYTES)
            # A separator of its own before each text: it matches nothing, so no run goes beyond a text.
            separators = mix(np.arange(1, len(first), dtype=np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            codes = np.insert(hashes, first[:-1], separators)
            begin = first + np.arange(len(first)) + 1
            start, length, period = caught_runs(codes, int(np.diff(first).max()), min_length)
            # Words after the first period of a run are repetitions; count how many runs say so.
            depth = np.zeros(len(codes) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            kept = np.cumsum(depth) == 0
            text = raw.tobytes()
            row = np.searchsorted(begin, start, "right") - 1
            repeating = set(row.tolist())
            collapsed = []
            for i in range(batch.num_rows):
                own = text[at[i] : at[i + 1]].split()
                if i in repeating:
                    own = [w for w, k in zip(own, kept[begin[i] :]) if k]
                collapsed.append(b" ".join(own))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            runs = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int64)) for x in (start - begin[row], length, period)], ["start", "length", "period"]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    return run


def collapse_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``documents(doc_id, text)``.

    ``runs`` lists start (a word's number from 0), length and smallest period, in
    words, of every run of at least ``min_length`` words, by start and period.
    ``collapsed`` is the text with only the first period of every run, its words
    joined by single spaces.  Words are separated by ASCII white space; letters
    differ by case.  NULL and empty texts have no runs and collapse to ''.  Runs
    may overlap, and a very long text is one row's work.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.make_valid_utf8("text").alias("text")).mapInArrow(
        _collapse(min_length), f"doc_id {kind}, runs array<{_RUN}>, collapsed string"
    )


def run_report(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Number of runs, the longest one, and checksums of the runs and of the collapsed text, for every document."""
    found = collapse_runs(documents, min_length)
    # The longest run; the first one among equals, then the one of the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
