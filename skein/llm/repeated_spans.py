"""Removes byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting every suffix of a corpus is out of reach, so only those at anchors are
compared.  The anchor of a string of ``length`` bytes is the smallest hash among
its grams of ``GRAM`` bytes; equal strings have the same anchor at the same
place, so strings can only repeat among the suffixes of one anchor.

Most anchors occur once and are dropped.  Contexts (an anchor with all strings
it stands for) that repeat as a whole are settled by counting.  What is left,
mostly at the edges of copied passages, is compared byte by byte: the suffixes
to the right and the reversed texts to the left of each anchor are sorted with
hash comparisons, where the common extension of two suffixes is found by binary
search over prefix hashes, and neighbours in both orders tell which strings
occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import text as T
from skein.llm.store import stored
from skein.plans.common import table

LENGTH = 400
GRAM = 100
#: Contexts of one anchor that one task compares; more are compared by the hashes of their strings, spread over tasks.
GROUP = 20_000
#: Rows of one key that may meet in one task; keys with more are few, so they are sent to the rows.
FREQUENT = 10_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` successive values."""
    count = len(values) - width + 1
    pad = -len(values) % width
    rows = np.append(values, np.full(pad, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchors(raw: np.ndarray, at: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes within rows: (gram hash, context hash, row, place, first, last).

    ``first`` and ``last`` are the starts of the strings with that anchor, in bytes of ``raw`` like ``place``.
    """
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums = T.prefix_hashes(raw)
    start = np.arange(len(raw) - gram + 1)
    hashes = T.span_hashes(sums, start, start + gram)
    low = np.uint64((1 << len(raw).bit_length()) - 1)
    smallest = sliding_minimum((hashes & ~low) | start.astype(np.uint64), length - gram + 1) & low
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = np.flatnonzero(row[: len(smallest)] == row[length - 1 :])
    place = smallest[inside].astype(np.int64)
    new = np.append(True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1)) if len(place) else np.zeros(0, bool)
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)] if len(place) else first
    place = place[new]
    context = T.span_hashes(sums, first, last + length) ^ T.mix((place - first).astype(np.uint64))
    return hashes[place].view(np.int64), context.view(np.int64), row[first], place, first, last


def _anchor_rows(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, at in T.blocks(batches, "text"):
            key, context, row, place, first, last = anchors(raw, at, length, gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(context), rows.column("doc").take(pa.array(row)),
                 *(pa.array((x - at[row]).astype(np.int32)) for x in (place, first, last))],
                ["anchor", "context", "doc", "place", "first", "last"],
            )

    return run


class Suffixes:
    """Texts that start at given places of a buffer, compared by prefix hashes."""

    def __init__(self, raw: np.ndarray, start: np.ndarray, size: np.ndarray, group: np.ndarray):
        self.raw, self.start, self.size, self.group = raw, start, size, group
        self.sums, self.inverse = T.prefix_hashes(raw), T.powers(len(raw) + 1)[1]

    def _hash(self, x: np.ndarray, n: np.ndarray) -> np.ndarray:
        at = self.start[x]
        return (self.sums[at + n] - self.sums[at]) * self.inverse[at]

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes ``x`` and ``y``, by binary search."""
        low, high = np.zeros(len(x), np.int64), np.minimum(self.size[x], self.size[y])
        while (low < high).any():
            mid = (low + high + 1) >> 1
            same = self._hash(x, mid) == self._hash(y, mid)
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    def less(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether suffix ``x`` comes before ``y``: by group, then text, then number."""
        n = self.common(x, y)
        ends = (n == self.size[x]) | (n == self.size[y])
        last = len(self.raw) - 1
        a = self.raw[np.minimum(self.start[x] + n, last)].astype(np.int64)
        b = self.raw[np.minimum(self.start[y] + n, last)].astype(np.int64)
        a, b = np.where(ends, self.size[x], a), np.where(ends, self.size[y], b)
        text = (a < b) | ((a == b) & (x < y))
        return np.where(self.group[x] == self.group[y], text, self.group[x] < self.group[y])

    def order(self) -> np.ndarray:
        """Numbers of all suffixes in order, by merging sorted runs of twice the length each time."""
        n, width = len(self.start), 1
        order = np.arange(n)
        while width < n:
            place = np.arange(n)
            base = place // (2 * width) * (2 * width)
            left = place - base < width
            low = np.where(left, np.minimum(base + width, n), base)  # the other run
            begin, high = low.copy(), np.where(left, np.minimum(base + 2 * width, n), base + width)
            while (open_ := np.flatnonzero(low < high)).size:
                mid = (low[open_] + high[open_]) >> 1
                before = self.less(order[mid], order[open_])
                low[open_[before]] = mid[before] + 1
                high[open_[~before]] = mid[~before]
            merged = np.empty_like(order)
            merged[base + (place - base - np.where(left, 0, width)) + (low - begin)] = order
            order, width = merged, 2 * width
        return order

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """The order, and the common extension of each suffix with the one before it (-1: another group)."""
        order = self.order()
        shared = np.full(len(order), -1)
        a, b = order[:-1], order[1:]
        n = self.common(a, b)
        n[self.group[a] != self.group[b]] = -1
        # Hashes may collide: the extensions are checked on the texts themselves.
        for i in np.flatnonzero(n > 0):
            x, y = self.start[a[i]], self.start[b[i]]
            if not np.array_equal(self.raw[x : x + n[i]], self.raw[y : y + n[i]]):
                n[i] = np.argmin(self.raw[x : x + n[i]] == self.raw[y : y + n[i]])
        shared[1:] = n
        return order, shared


def repeated_starts(
    raw: np.ndarray, place: np.ndarray, left: np.ndarray, right: np.ndarray, group: np.ndarray, length: int
) -> np.ndarray:
    """Which strings around anchors occur around another anchor of the same group.

    Anchor ``j`` stands at ``place[j]`` of ``raw`` with ``left[j]`` bytes of context before and ``right[j]`` after
    it.  Row ``i`` of the result is for the strings that start ``i`` bytes before their anchors.
    """
    after = Suffixes(raw, place, right, group)
    before = Suffixes(np.ascontiguousarray(raw[::-1]), len(raw) - place, left, group)
    (order_a, shared_a), (order_b, shared_b) = after.neighbours(), before.neighbours()
    out = np.zeros((int(left.max(initial=0)) + 1, len(place)), bool)
    class_a, class_b = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
    for i in range(len(out)):
        fits = np.flatnonzero((left >= i) & (right >= length - i))
        if len(fits) < 2:
            continue
        class_a[order_a] = np.cumsum(shared_a < length - i)
        class_b[order_b] = np.cumsum(shared_b < i)
        both = class_a[fits] * (len(place) + 1) + class_b[fits]
        by = np.argsort(both, kind="stable")
        same = both[by][1:] == both[by][:-1]
        out[i, fits[by[np.append(same, False) | np.append(False, same)]]] = True
    return out


def _contexts(length: int):
    """The text around each open anchor of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for doc, value, opened in zip(batch.column("doc").to_pylist(), texts, batch.column("opened").to_pylist()):
                text = value.as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"anchor": o["anchor"], "doc": doc, "single": o["single"], "place": o["place"], "before": o["place"] - o["first"],
                      "part": text[o["first"] : o["last"] + length]} for o in opened],
                    schema=_CONTEXT,
                )

    return run


_CONTEXT = pa.schema([
    ("anchor", pa.int64()), ("doc", pa.int64()), ("single", pa.bool_()), ("place", pa.int32()), ("before", pa.int32()),
    ("part", pa.binary()),
])


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _compare(length: int):
    """Spans of repeated strings around the anchors that occur once; rows come sorted by anchor."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        raw, at = T.utf8(rows.column("part"))
        before = rows.column("before").to_numpy().astype(np.int64)
        place = at[:-1] + before
        found = repeated_starts(raw, place, before, at[1:] - place, rows.column("anchor").to_numpy(), length)
        doc, own = rows.column("doc").to_numpy(), rows.column("place").to_numpy()
        out = [[], [], []]
        for j in np.flatnonzero(rows.column("single").to_numpy() & found.any(0)):
            for low, high in zip(*_runs(found[:, j])):
                out[0].append(doc[j])
                out[1].append(own[j] - high + 1)
                out[2].append(own[j] - low + length)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["doc", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            held.append(batch)
            size += batch.nbytes
            cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if size > T.BLOCK_BYTES and cut:  # the last anchor may go on in the next batch
                held[-1] = batch.slice(0, cut)
                yield spans(pa.Table.from_batches(held))
                held = [batch.slice(cut)]
                size = held[0].nbytes
        if held:
            yield spans(pa.Table.from_batches(held))

    return run


def _string_hashes(length: int):
    """The hash of every string around each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, at in T.blocks(batches, "part"):
            sums = T.prefix_hashes(raw)
            row = np.repeat(np.arange(len(at) - 1), np.maximum(np.diff(at) - length + 1, 0))
            start = np.arange(len(row)) - np.searchsorted(row, row) + at[row]
            first = (rows.column("place").to_numpy() - rows.column("before").to_numpy()).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(T.span_hashes(sums, start, start + length).view(np.int64)), rows.column("doc").take(pa.array(row)),
                 pa.array(start - at[row] + first[row])],
                ["string", "doc", "start"],
            )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for value, starts, ends in zip(batch.column("text").cast(pa.binary()), batch.column("starts"), batch.column("ends")):
            raw = np.frombuffer(value.as_py() or b"", np.uint8)
            change = np.zeros(len(raw) + 1, np.int64)
            if starts.is_valid:
                np.add.at(change, starts.values.to_numpy(), 1)
                np.add.at(change, ends.values.to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            low, high = _runs(gone)
            out.append((raw[~gone].tobytes(), [{"start": int(a), "end": int(b)} for a, b in zip(low, high)]))
        kept, removed = zip(*out) if out else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "kept", "removed"],
        )


def _with_keys(rows: DataFrame, keys: DataFrame, on: list[str], n: str) -> DataFrame:
    """``rows`` joined with the distinct ``keys``, whose column ``n`` counts the rows of each.

    A line that fills whole texts has the same anchor at every place, so one
    key may have most rows.  They stay where they are instead of meeting in
    one task.
    """
    often = F.broadcast(keys.where(F.col(n) > FREQUENT))
    others = rows.join(often, on, "left_anti").join(keys.where(F.col(n) <= FREQUENT), on)
    return rows.join(often, on).unionByName(others)


def remove_repeated(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, kept, removed)`` for every row of ``documents(doc_id, text)``.

    Texts are taken as UTF-8 bytes.  Every byte is removed that is covered by
    a string of ``length`` bytes which also starts anywhere else in the
    corpus, in the same row or another; strings never cross rows.  ``kept``
    holds the remaining bytes and ``removed`` the longest removed runs
    (start, end).

    NULL counts as empty; texts shorter than ``length`` stay whole.  Repeated
    rows are copies of each other, so long ones lose all their text.  An empty
    table gives no rows; other columns are ignored.
    """
    gram = max(1, length // 4)
    docs = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    found = stored(
        docs.select("doc", "text").mapInArrow(
            _anchor_rows(length, gram), "anchor long, context long, doc long, place int, first int, last int"
        ),
        "anchors",
    )
    often = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "frequent-anchors")
    found = stored(_with_keys(found, often, ["anchor"], "n").drop("n"), "repeated-anchors")
    contexts = stored(
        found.groupBy("anchor", "context").agg(
            F.count("*").alias("n"), F.min(F.struct("doc", "place", "first", "last")).alias("one")
        ),
        "contexts",
    )
    settled = (
        _with_keys(found, contexts.where("n > 1").select("anchor", "context", "n"), ["anchor", "context"], "n")
        .select("doc", F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end"))
    )
    mixed = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"), F.min("n").alias("least")).where("contexts > 1 and least = 1")
    opened = stored(
        _with_keys(contexts, mixed, ["anchor"], "contexts").select(
            "one.doc", "contexts", F.struct("anchor", (F.col("n") == 1).alias("single"), "one.place", "one.first", "one.last").alias("o")
        ),
        "open-contexts",
    )

    def around(rows: DataFrame) -> DataFrame:
        per_text = rows.groupBy("doc").agg(F.collect_list("o").alias("opened"))
        return docs.select("doc", "text").dropDuplicates(["doc"]).join(per_text, "doc").mapInArrow(
            _contexts(length), "anchor long, doc long, single boolean, place int, before int, part binary"
        )

    spans = settled.union(
        around(opened.where(F.col("contexts") <= GROUP)).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), "doc long, start long, end long")
    )
    if not opened.where(F.col("contexts") > GROUP).isEmpty():
        strings = stored(
            around(opened.where(F.col("contexts") > GROUP)).mapInArrow(_string_hashes(length), "string long, doc long, start long")
            .distinct(),
            "strings",
        )
        again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
        spans = spans.union(
            _with_keys(strings, again, ["string"], "n").select("doc", "start", (F.col("start") + length).alias("end"))
        )
    per_text = spans.distinct().groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    ).select("doc", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    return docs.join(per_text, "doc", "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        _cut, "doc_id long, kept binary, removed array<struct<start: long, end: long>>"
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings leaves of every document."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return remove_repeated(table(spark, data_dir, "documents")).select(
        "doc_id", (F.length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
