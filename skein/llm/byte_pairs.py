"""Byte-level BPE: texts to token ids by a table of ranks, and ids back to text.

A text is cut into pieces by a pattern.  In each piece the pair of neighbouring
tokens with the lowest rank is merged, the leftmost one among equals, until no
pair has a rank.  A segment tree over the piece's byte positions holds the rank
of the pair that starts at each token, so the next merge is found at its root,
and a merge changes three leaves: a piece of n bytes takes n log n steps, however
long it is.  The trees of many pieces grow side by side in one array, and each
step merges one pair in all of them.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from skein.plans.common import table

RANKS = "byte_bpe_50k.tiktoken"
#: How texts are cut for the rank files: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker remembers; the memory is emptied when full.
REMEMBERED_PIECES = 500_000
#: Characters of text cut into pieces at once.
BLOCK = 500_000

#: Above every rank.
_NO_RANK = 1 << 32


class Ranks:
    """The merges of a table from tokens to their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pairs, self.merged = np.array([*pairs, (-2, _NO_RANK)], np.int64).T

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two tokens make up together; -1 stands for no token."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, self.merged[at], _NO_RANK)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece, as 32-bit integers; the work grows with the longest piece, so mix no lengths."""
        count, longest = len(pieces), max(map(len, pieces))
        size = 1 << max(1, (longest - 1).bit_length())
        text = np.frombuffer(b"".join(p.ljust(size + 1, b"\0") for p in pieces), np.uint8).reshape(count, size + 1)
        places = np.arange(size + 1)
        ids = np.where(places < np.array([[len(p)] for p in pieces]), self.of_byte[text], -1)
        after, before = np.tile(places + 1, (count, 1)), np.tile(places - 1, (count, 1))
        # Leaves hold rank * size + position, so the smallest one is the leftmost pair of the lowest rank.
        tree = np.empty((count, 2 * size), np.int64)
        tree[:, size:] = self._rank(ids[:, :-1], ids[:, 1:]) * size + places[:-1]
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.arange(count)
        while True:
            row = row[tree[row, 1] < _NO_RANK * size]
            if not len(row):
                break
            rank, left = np.divmod(tree[row, 1], size)
            right = after[row, left]
            ids[row, left], ids[row, right] = rank, -1
            after[row, left] = following = after[row, right]
            before[row, following] = left
            previous = before[row, left] % size  # of the first token: the last place, whose pair never has a rank
            changed = [right, left, previous]
            for place, pair in zip(changed, [
                _NO_RANK, self._rank(rank, ids[row, following]),
                np.where(previous < left, self._rank(ids[row, previous], rank), _NO_RANK),
            ]):
                tree[row, size + place] = pair * size + place
            for place in changed:
                node = size + place
                for _ in range(size.bit_length() - 1):
                    lowest = np.minimum(tree[row, node], tree[row, node ^ 1])
                    node >>= 1
                    tree[row, node] = lowest
        flat = ids[ids >= 0].astype(np.int32).tobytes()
        ends = np.cumsum((ids >= 0).sum(1) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


@cache
def _unknown_letters() -> re.Pattern:
    """Letters and digits that ``regex`` knows but the rank files' own library doesn't yet.

    The two follow different versions of Unicode.
    """
    import tiktoken

    found = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000)))))
    matcher = tiktoken.Encoding(
        "letters", pat_str=r"[\p{L}\p{N}]", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={}
    )
    known = set(bytes(matcher.encode_ordinary("".join(found))).decode())
    unknown = {ord(c) for c in found if c not in known}
    starts, ends = (sorted(c for c in unknown if c + step not in unknown) for step in (-1, 1))
    ranges = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends)) + "\uffff"
    return re.compile(f"(?=[{ranges[0]}-\U0010ffff])[{ranges}]")  # the first test is quick and fails for most letters


class BytePairs:
    """Encodes and decodes with the ranks of one file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = Ranks({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
        self.tokens = {rank: token for token, rank in self.ranks.ranks.items()}
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not _unknown_letters().search(text):
            return self.split.findall(text)
        copy = _unknown_letters().sub("\ufffd", text)  # in which such letters are signs
        return [text[m.start() : m.end()] for m in self.split.finditer(copy)]

    def _learn(self, pieces: set[str]) -> None:
        """Work out the ids of pieces that aren't known yet."""
        if len(self.known) + len(pieces) > REMEMBERED_PIECES:
            self.known = {}
        groups = defaultdict(list)
        for piece in pieces.difference(self.known):
            token = piece.encode()
            if token in self.ranks.ranks:
                self.known[piece] = self.ranks.ranks[token].to_bytes(4, sys.byteorder)
            else:
                groups[len(token).bit_length()].append(piece)
        for group in groups.values():
            self.known.update(zip(group, self.ranks.encode([piece.encode() for piece in group])))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of every text."""
        held, size = [], 0
        for text in texts:
            held.append(self._pieces(text))
            size += len(text)
            if size >= BLOCK:
                yield from self._ids(held)
                held, size = [], 0
        yield from self._ids(held)

    def _ids(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        self._learn(set().union(*texts))
        for pieces in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def _loaded(path: str) -> BytePairs:
    """One instance for each file in a worker."""
    return BytePairs(path)


def token_ids(text: Column, ranks: str) -> Column:
    """The ids of a text by the rank file at the path ``ranks``, which every executor must be able to open.

    NULL and empty texts give an empty array; bytes that are no UTF-8 are read
    as U+FFFD.  There are no special tokens: their names are ordinary text.
    """

    @arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        pairs = _loaded(ranks)
        ids = list(pairs.encode(t.as_py() for t in texts))
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return encode(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def token_text(ids: Column, ranks: str) -> Column:
    """The bytes that an array of ids stands for; NULL and an empty array give none."""

    @arrow_udf(BinaryType())
    def decode(lists: pa.Array) -> pa.Array:
        pairs = _loaded(ranks)
        return pa.array([pairs.decode(x.values.to_pylist()) for x in lists], pa.binary())

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def token_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text that they decode to."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = table(spark, data_dir, "documents").select("doc_id", token_ids(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(token_text(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
