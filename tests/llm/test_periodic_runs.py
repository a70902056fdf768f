"""Periodic runs against a search over all periods and places."""

from __future__ import annotations

import random

import numpy as np

from skein.llm import periodic_runs
from skein.llm.text import mix


def all_runs(items: list, min_length: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(items) // 2 + 1):
        at = 0
        while at + period < len(items):
            end = at
            while end + period < len(items) and items[end] == items[end + period]:
                end += 1
            if end > at and end - at + period >= max(min_length, 2 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_same_runs_as_a_plain_search():
    r = random.Random(5)
    for _ in range(1500):
        items = [r.randrange(r.choice([1, 2, 3, 5])) for _ in range(r.randrange(90))]
        if items and r.random() < 0.5:  # repeat the end of the list
            start, period = r.randrange(len(items)), r.randrange(1, 20)
            items[start:] = [(items[start:] * 20)[i % period] for i in range(len(items) - start)]
        min_length = r.choice([2, 5, 12, 13])
        codes = mix(np.array(items, np.uint64) + np.uint64(7))
        found = zip(*(x.tolist() for x in periodic_runs.caught_runs(codes, len(items), min_length)))
        assert list(found) == all_runs(items, min_length), items


def test_texts(spark):
    sentence = "one more time with feeling please"
    # Rows made up for the test: looped, equal, NULL, empty, case-changed and very long texts, one with a
    # space that joins words, and a clashing column.
    rows = [
        (1, f"start here {sentence} {sentence}\n{sentence} end", "x"), (1, f"start here {sentence} {sentence}\n{sentence} end", "x"),
        (2, None, "x"), (3, " \t\n", "x"), (4, f"{sentence} {sentence.upper()}", "x"), (None, "again " * 50_000, "x"),
        (6, "again " * 11, "x"), (7, "\u00a0".join([sentence] * 5), "x"),
    ]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    runs = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found]
    assert sorted(runs, key=str) == sorted([
        (1, [(2, 18, 6)], f"start here {sentence} end"), (1, [(2, 18, 6)], f"start here {sentence} end"),
        (2, [], ""), (3, [], ""), (4, [], f"{sentence} {sentence.upper()}"), (None, [(0, 50_000, 1)], "again"),
        (6, [], " ".join(["again"] * 11)), (7, [(1, 24, 5)], f"{sentence}\u00a0one please"),
    ], key=str)


def test_runs_do_not_cross_texts(spark):
    rows = [(i, "tin copper " * 5) for i in range(40)]
    found = periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert len(found) == 40 and all(r.n_runs == 0 and r.start is None and r.exponent_milli is None for r in found)


def test_longest_run(spark):
    text = "a b " * 6 + "middle " + "c d e f " * 3 + "end " + "g " * 12
    (row,) = periodic_runs.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 12, 2, 6000)


def test_no_documents(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
