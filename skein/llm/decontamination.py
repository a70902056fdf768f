"""Finds documents that contain passages of benchmark items, by winnowed fingerprints.

A fingerprint is the hash of ``gram`` successive words; of all fingerprints in
a sliding window only the smallest is kept.  Any span of ``gram + width - 1``
common words holds one common window, and so one common kept fingerprint.
With the defaults this guarantees every common span of 10 words.

Documents keep only fingerprints that may occur in the benchmark, tested
against a bit map of fixed size; around those, whole spans of 10 words are
hashed and joined with the spans of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm import text as T
from skein.llm.store import stored
from skein.plans.common import table

SPAN_WORDS = 10
GRAM = 5
#: The bit map takes 2 MB whatever the size of the benchmark.
MAP_BITS = 24

_SEPARATORS = bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))


def _fingerprints(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the fingerprints that windows of ``width`` grams keep."""
    return T.distinct(T.window_minima(grams, width))


def _item_spans(span: int, gram: int):
    """Every span of an item as (item_id, n, span hash, fingerprint); a shorter item is one span of ``n`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, at in T.blocks(batches, "text"):
            hashes, first = T.words(raw, at, T.byte_table(_SEPARATORS))
            out = [[], [], [], []]
            for row, item in enumerate(rows.column("item_id").to_pylist()):
                own = hashes[first[row] : first[row + 1]]
                if not len(own):
                    continue
                n = min(span, len(own))
                spans = T.grams(own, n)
                if n < span:
                    marks = spans
                else:
                    small = T.grams(own, gram)
                    marks = small[T.window_minima(small, span - gram + 1)]
                out[0] += [item] * len(spans)
                out[1] += [n] * len(spans)
                out[2].append(spans)
                out[3].append(marks)
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()),
                     *(pa.array(np.concatenate(x).view(np.int64)) for x in out[2:])],
                    ["item_id", "n", "span", "mark"],
                )

    return run


def _document_spans(bitmap, lengths: list[int], span: int, gram: int):
    """Per document a row with its word count (``n`` = 0), and a row for every span that may be an item's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap.value, np.uint8)

        def known(values: np.ndarray) -> np.ndarray:
            low = values & np.uint64((1 << MAP_BITS) - 1)
            return (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1

        for rows, raw, at in T.blocks(batches, "text"):
            hashes, first = T.words(raw, at, T.byte_table(_SEPARATORS))
            key = T.span_hashes(T.prefix_hashes(raw), at[:-1], at[1:]).view(np.int64)
            found = [(np.arange(len(key)), np.zeros(len(key), np.int64), np.diff(first), np.zeros(len(key), np.uint64))]
            row_of = np.repeat(np.arange(len(key)), np.diff(first))

            def keep(start: np.ndarray, n: int) -> None:
                """Spans of ``n`` words from ``start`` that end in the row they start in."""
                start = start[(start >= 0) & (start + n <= len(hashes))]
                start = start[row_of[start] == row_of[start + n - 1]]
                if len(start):
                    found.append((row_of[start], start - first[row_of[start]], np.full(len(start), n), T.grams(hashes, n)[start]))

            if span in lengths:
                small = T.grams(hashes, gram)
                # Minima over the whole block: windows that cross documents only add candidates.
                marks = _fingerprints(small, span - gram + 1)
                marks = marks[known(small[marks])]
                keep(T.distinct((marks[:, None] - np.arange(span - gram + 1)).ravel()), span)
            for n in lengths:
                if n < span and len(hashes) >= n:
                    keep(np.flatnonzero(known(T.grams(hashes, n))), n)
            row, pos, n, value = (np.concatenate(x) for x in zip(*found))
            is_span = np.arange(len(row)) >= len(key)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(key[row]), pa.array(pos.astype(np.int64)),
                 pa.array(n.astype(np.int64)), pa.array(value.view(np.int64)), pa.array(is_span)],
                ["doc_id", "text_key", "pos", "n", "span", "is_span"],
            )

    return run


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """What of each document also stands in ``benchmark(item_id, text)``.

    Words are runs of ASCII letters and digits and of all other characters
    outside ASCII, A-Z in lower case.  Every span of ``span_words`` successive
    words of an item is looked for; an item of fewer words is one span, one
    without words is never found.  Returns for each row of ``documents(doc_id,
    text)``: doc_id, n_words, n_hit (words inside any found span), n_items,
    items_sha256 (of the sorted item_ids, comma-joined; of nothing when there
    are none) and contaminated (``n_hit > 0``).

    NULL texts have no words.  Repeated rows give repeated results, repeated
    items count once, a NULL item_id is left out.  Empty tables are fine: no
    documents give no rows, no items give no hits.  Other columns are ignored.
    """
    spark = documents.sparkSession
    items = stored(
        benchmark.where("item_id is not null").select("item_id", "text")
        .mapInArrow(_item_spans(span_words, GRAM), "item_id long, n int, span long, mark long"),
        "benchmark-spans",
    )
    lengths = [r.n for r in items.select("n").distinct().collect()]
    # At most 2**MAP_BITS different positions, however large the benchmark is.
    cells = items.select(F.expr(f"mark & {(1 << MAP_BITS) - 1}").cast("int").alias("cell")).distinct().toArrow()
    bits = np.zeros(1 << MAP_BITS, bool)
    bits[cells.column("cell").to_numpy()] = True
    bitmap = spark.sparkContext.broadcast(np.packbits(bits, bitorder="little").tobytes())

    scanned = stored(
        documents.select("doc_id", "text").mapInArrow(
            _document_spans(bitmap, lengths, span_words, GRAM),
            "doc_id long, text_key long, pos long, n long, span long, is_span boolean",
        ),
        "document-spans",
    )
    spans = items.select(F.col("span"), F.col("n").cast("long").alias("n"), "item_id").distinct()
    hits = scanned.where("is_span").join(spans, ["span", "n"]).select(
        F.coalesce("doc_id", F.lit(-1)).alias("d"), "text_key", "pos", (F.col("pos") + F.col("n")).alias("end"), "item_id"
    )
    places = hits.groupBy("d", "text_key", "pos").agg(F.max("end").alias("end"))
    before = F.max("end").over(
        Window.partitionBy("d", "text_key").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = (
        places.withColumn("from", F.greatest("pos", F.coalesce(before, F.lit(0))))
        .groupBy("d", "text_key").agg(F.sum(F.greatest(F.lit(0), F.expr("end - `from`"))).alias("n_hit"))
    )
    named = hits.groupBy("d", "text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = covered.join(named, ["d", "text_key"])
    return (
        scanned.where("not is_span").select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("d"), "text_key", "n")
        .join(found, ["d", "text_key"], "left")
        .select(
            "doc_id", F.col("n").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", F.coalesce("items", F.array().cast("array<string>"))), 256).alias("items_sha256"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a passage of the benchmark; rows whose doc_id is NULL stay."""
    hit = contaminated_documents(documents, benchmark).where("contaminated and doc_id is not null").select("doc_id")
    return documents.join(hit.distinct(), "doc_id", "left_anti").select(documents.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
