"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending order of their ids and packed end to end.
Every shard is an Arrow IPC file whose batches hold two fixed-size lists per
row, ``ids`` and ``mask`` (false for the padding of the last row).  Such files
can be mapped into memory, and sequence ``i`` is read in place without parsing
anything before it.  A second file per shard lists the documents with their
token counts.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.store import stored
from skein.plans.common import table, work_dir

SEQUENCE_LENGTH = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: Documents encoded at once.
ROWS = 5000
#: Words whose ids a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 500_000

LISTING = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])

#: Letters, then ASCII punctuation other than the apostrophe, which starts pieces such as 's.
_LETTERS_AND_TAIL = r"^(?P<head>\pL+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each different word of a batch is encoded once.  A word's leading letters
    and the punctuation after them are separate pieces to such a tokenizer, so
    the two are encoded apart and the letters remembered; any other word is
    encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        # Byte-level vocabularies write each byte as a printable character: itself, or the next free one from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in shown]
        self.bytes_as_text = {b: 256 + i for i, b in enumerate(hidden)}

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.kind.itemsize == 2 else "I", ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters only."""
        ids = self.known.get(word)
        if ids is None:
            if word.isascii():
                ids = self._packed([t.id for t in self.model.tokenize(word)])
            else:
                lower = word.lower()
                # One letter may become several in lower case, or depend on its place; the tokenizer knows how.
                if len(lower) != len(word) or "\u03a3" in word or not unicodedata.is_normalized("NFC", lower):
                    ids = self._whole(word)
                else:
                    shown = lower.encode().decode("latin-1").translate(self.bytes_as_text)
                    ids = self._packed([t.id for t in self.model.tokenize(shown)])
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of ids of each."""
        parts = pc.extract_regex(pc.ascii_lower(words), _LETTERS_AND_TAIL)
        whole = words.filter(parts.is_null()).to_pylist()
        head = parts.field("head").fill_null("").dictionary_encode()
        tail = parts.field("tail").fill_null("").dictionary_encode()
        heads, tails = head.dictionary.to_pylist(), tail.dictionary.to_pylist()
        pieces = [self._letters(w) for w in heads] + [self._whole(w) for w in tails + whole]
        first = head.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        second = tail.indices.to_numpy(zero_copy_only=False) + len(heads)
        if whole:
            second[np.flatnonzero(parts.is_null())] = np.arange(len(whole)) + len(heads) + len(tails)
        ids, sizes = self._gather(pieces, np.stack([first, second], 1).ravel())
        return ids, sizes.reshape(-1, 2).sum(1)

    def _gather(self, pieces: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.kind.itemsize
        return _expand(np.frombuffer(b"".join(pieces), self.kind), sizes, which)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        words = lists.flatten().dictionary_encode()
        ids, lengths = _expand(*self._words(words.dictionary), words.indices.to_numpy(zero_copy_only=False))
        at = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        return ids, np.diff(at[bounds])


def _expand(flat: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs number ``which`` of ``flat``, cut into runs of ``sizes``, in that order, and the size of each."""
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[which]
    take = np.repeat(starts[which] - (np.cumsum(lengths) - lengths), lengths)
    take += np.arange(len(take))
    return flat[take], lengths


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class SequenceWriter:
    """Packs ids end to end into rows of ``length`` ids and writes them as Arrow batches."""

    def __init__(self, sink, length: int, kind: np.dtype):
        self.length, self.kind = length, kind
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)),
        ])
        self.out = pa.ipc.new_file(sink, self.schema)
        self.rest = np.zeros(0, kind)

    def _write(self, ids: np.ndarray, valid: int) -> None:
        mask = np.arange(len(ids)) < valid
        self.out.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema
        ))

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids])
        full = len(ids) - len(ids) % self.length
        if full:
            self._write(ids[:full], full)
        self.rest = ids[full:]

    def close(self) -> None:
        if len(self.rest):
            padded = np.zeros(self.length, self.kind)
            padded[: len(self.rest)] = self.rest
            self._write(padded, len(self.rest))
        self.out.close()


def read_ids(source) -> Iterator[np.ndarray]:
    """The unpadded ids of a shard, one array per batch."""
    with pa.ipc.open_file(source) as file:
        for k in range(file.num_record_batches):
            batch = file.get_batch(k)
            ids, mask = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
            yield ids if mask[-1] else ids[mask]


def _write_shards(folder: str, tokenizer: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, system, name, total, first = None, None, "", 0, None
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                rows = batch.slice(lo, ROWS)
                if encoder is None:
                    encoder = _encoder(tokenizer)
                    system, root = _file_system(folder)
                    # A name of its own for each attempt: what a lost task has left is never read.
                    name = f"{rows.column('shard')[0].as_py():06d}-{uuid.uuid4().hex}"
                    system.create_dir(root, recursive=True)
                    data = system.open_output_stream(f"{root}/{name}.arrow")
                    docs = system.open_output_stream(f"{root}/{name}.documents.arrow")
                    sequences = SequenceWriter(data, length, encoder.kind)
                    listing = pa.ipc.new_file(docs, LISTING)
                    first = rows.column("shard")[0].as_py()
                ids, counts = encoder.encode(rows.column("text"))
                ends = np.cumsum(counts)
                sequences.add(np.insert(ids, ends, end_id))
                listing.write_batch(pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts + 1)], schema=LISTING
                ))
                total += int(ends[-1]) + rows.num_rows
        if encoder is not None:
            sequences.close()
            listing.close()
            data.close()
            docs.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([first], pa.int64()), pa.array([name]), pa.array([total], pa.int64())], ["shard", "name", "n_tokens"]
            )

    return run


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Encode ``documents(doc_id, text)`` into Arrow files under ``folder``; returns ``(shard, name, n_tokens, start)``.

    Every document's ids are followed by ``end_id``.  Shards follow each other
    in ascending order of doc_id (NULL first, ties by text), and ``start`` counts the ids of
    all earlier shards.  ``folder`` must be reachable from all executors, and
    ``tokenizer`` is the path of a tokenizers file on each of them.  NULL and
    empty texts give only ``end_id``; an empty table gives no shards.
    """
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id().cast("long"))
    )
    shards = stored(
        ordered.mapInArrow(_write_shards(folder, tokenizer, length, end_id), "shard long, name string, n_tokens long"),
        "token-shards",
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Read shards back: ``(doc_id, start, n_tokens, ids_crc32)`` for every document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                system, root = _file_system(folder)
                with system.open_input_file(f"{root}/{shard['name']}.documents.arrow") as f:
                    docs = pa.ipc.open_file(f).read_all()
                counts = docs.column("n_tokens").to_numpy()
                sums, doc, left, crc = np.zeros(len(counts), np.int64), 0, int(counts[0]), 0
                with system.open_input_file(f"{root}/{shard['name']}.arrow") as f:
                    for ids in read_ids(f):
                        data, at = memoryview(ids.astype("<u4")).cast("B"), 0
                        while at < len(data):
                            size = min(4 * left, len(data) - at)
                            crc = zlib.crc32(data[at : at + size], crc)
                            at, left = at + size, left - size // 4
                            if not left:
                                sums[doc] = crc
                                doc, crc = doc + 1, 0
                                left = int(counts[doc]) if doc < len(counts) else -1
                if doc != len(counts):
                    raise ValueError(f"{shard['name']}: {doc} of {len(counts)} documents could be read")
                starts = shard["start"] + np.cumsum(counts) - counts
                yield from pa.table({
                    "doc_id": docs.column("doc_id"), "start": starts, "n_tokens": counts, "ids_crc32": sums,
                }).to_batches()

    n = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(n).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token files in a new shared folder and list its documents as read back from them."""
    folder = work_dir(documents.sparkSession, "token-files")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_token_files(write_token_files(documents, folder, path), folder)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents."""
    return token_index(table(spark, data_dir, "documents"))
