"""Text that most pages of a site share: menus, notices and other parts of its template.

The different texts of all sites are sorted by site and cut into blocks.  In
every block the suffixes of the texts, as rows of words, are sorted; neighbours
that begin with the same ``SPAN_WORDS`` words show which runs of words stand in
which texts.  A run that stands in most texts of a site stands in most of its
texts in at least one block, so only such runs are counted over all blocks.

Exact copies of a text count once, and a passage that some pages copy from each
other is no part of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.sizing import bounded_broadcast
from skein.llm import text as T
from skein.llm.store import stored

SPAN_WORDS = 8

_SEPARATORS = np.arange(256, dtype=np.uint8)
_SEPARATORS[0] = 255  # no byte of UTF-8
_SEPARATORS[[10, 32]] = 0


def _site_words(rows: pa.RecordBatch, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, different for each site, and the row of each."""
    words, first = T.words(raw, at, _SEPARATORS)
    row = np.repeat(np.arange(rows.num_rows), np.diff(first))
    return words ^ T.mix(rows.column("site").to_numpy().view(np.uint64))[row], row


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, equal ones by place, and the rank of each."""
    order = np.argsort(keys, kind="stable")
    ordered, rank = keys[order], np.zeros(len(keys), np.int64)
    rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return order, rank


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` sorted by their first ``depth`` words, by prefix doubling, and the rank of each.

    Suffixes with the same first words have the same rank and keep their order.
    """
    order, rank = _ranked(words)
    known = 1
    while known < depth:
        step = min(known, depth - known)
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        order, rank = _ranked(rank * (len(words) + 1) + after)
        known += step
    return order, rank


def _common_runs(rows: pa.RecordBatch, raw: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """For each site, how many texts it has in a block and the codes of the runs that most of them share."""
    site = rows.column("site").to_numpy()
    _, first, number, size = np.unique(site, return_index=True, return_inverse=True, return_counts=True)
    runs: list[list[int]] = [[] for _ in size]
    words, row = _site_words(rows, raw, at)
    whole = row[: 1 - SPAN_WORDS] == row[SPAN_WORDS - 1 :]
    if whole.any():
        order, rank = suffix_array(words, SPAN_WORDS)
        order = order[order < len(whole)]
        order = order[whole[order]]
        new = np.append(True, np.diff(rank[order]) != 0)
        texts = np.add.reduceat(new | np.append(True, np.diff(row[order]) != 0), np.flatnonzero(new), dtype=np.int64)
        one = order[new]
        # Other blocks may hold more texts of the first and the last site.
        least = np.where((site == site[0]) | (site == site[-1]), 1, rows.column("least").to_numpy())
        one = one[(2 * texts > size[number][row[one]]) & (texts >= least[row[one]])]
        for i, code in zip(number[row[one]].tolist(), T.grams(words, SPAN_WORDS).view(np.int64)[one].tolist()):
            runs[i].append(code)
    return pa.RecordBatch.from_arrays(
        [pa.array(site[first]), rows.column("least").take(pa.array(first)), pa.array(size), pa.array(runs, pa.list_(pa.int64()))],
        ["site", "least", "texts", "runs"],
    )


def _unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key is new to the task, so that very many copies of one text never meet in one place."""
    seen: set[int] = set()
    for batch in batches:
        keys = batch.column("key").to_pylist()
        yield batch.take(pa.array([i for i, k in enumerate(keys) if not (k in seen or seen.add(k))], pa.int64()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Common runs of the different texts, block by block; rows come sorted by site and key."""
    last = None
    for batch in batches:
        keys = batch.column("key").to_pylist()
        batch = batch.take(pa.array([i for i, k in enumerate(keys) if k != (keys[i - 1] if i else last)], pa.int64()))
        last = keys[-1] if keys else last
        for block in T.blocks(iter([batch]), "text"):
            yield _common_runs(*block)


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The code of every run of words in every text."""
    for rows, raw, at in T.blocks(batches, "text"):
        words, row = _site_words(rows, raw, at)
        whole = np.flatnonzero(row[: 1 - SPAN_WORDS] == row[SPAN_WORDS - 1 :])
        runs = T.grams(words, SPAN_WORDS)[whole].view(np.int64)
        yield pa.RecordBatch.from_arrays([rows.column("key").take(pa.array(row[whole])), pa.array(runs)], ["key", "run"])


def site_templates(texts: DataFrame) -> DataFrame:
    """``(site, template)``: codes of the runs of words in more than half of the different texts of a site.

    ``texts(site, least, text)`` has words parted by single spaces or line
    feeds.  A run has to stand in at least ``least`` different texts.  Sites
    without such a run have no row.
    """
    keyed = texts.where("text != ''").select("site", F.xxhash64("site", "text").alias("key"), "least", "text")
    keyed = keyed.mapInArrow(_unseen, keyed.schema)
    blocks = stored(
        keyed.repartitionByRange("site", "key").sortWithinPartitions("site", "key")
        .mapInArrow(_compare, "site long, least int, texts long, runs array<long>"),
        "site-blocks",
    )
    common = stored(blocks.select("site", "least", F.explode("runs").alias("run")).distinct(), "common-runs")
    counts = (
        keyed.join(bounded_broadcast(common.select("site").distinct()), "site", "left_semi").mapInArrow(_all_runs, "key long, run long")
        .join(bounded_broadcast(common.select("run")), "run", "left_semi").distinct().groupBy("run").agg(F.count("*").alias("n"))
    )
    sizes = blocks.groupBy("site").agg(F.sum("texts").alias("texts"))
    most = common.join(counts, "run").join(sizes, "site").where("n >= least and 2 * n > texts")
    return stored(most.groupBy("site").agg(F.collect_list("run").alias("template")), "site-templates")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        template = batch.column("template")
        text = batch.column("text")
        if template.null_count < len(template):
            out = text.to_pylist()
            for i in np.flatnonzero(template.is_valid().to_numpy(zero_copy_only=False)).tolist():
                one = batch.slice(i, 1)
                words, _ = _site_words(one, *T.utf8(one.column("text")))
                gone = np.zeros(len(words), bool)
                for start in np.flatnonzero(np.isin(T.grams(words, SPAN_WORDS).view(np.int64), template[i].values.to_numpy())):
                    gone[start : start + SPAN_WORDS] = True
                if gone.any():
                    left = iter((~gone).tolist())
                    blocks = (" ".join(w for w in b.split(" ") if next(left)) for b in out[i].split("\n"))
                    out[i] = "\n".join(b for b in blocks if b)
            text = pa.array(out, pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])


def without_templates(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages(page_id, url, site, least, text)``, less its site's template."""
    templates = site_templates(pages.select("site", "least", "text"))
    return pages.select("page_id", "url", "site", "text").join(templates, "site", "left").mapInArrow(
        _remove, "page_id long, url string, text string"
    )
