"""Byte-level BPE against the library that the rank files are made for."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from skein.llm import byte_pairs

#: Made-up signs: letters of several scripts, white space of all kinds, and letters newer than most tables.
SIGNS = "ab e's 1\n\t=- \x1c\x85\x00 　½é漢字\U0001f600՘꟎\U00010940"


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS)


@pytest.fixture(scope="module")
def library(path):
    ranks = byte_pairs.BytePairs(path).ranks.ranks
    return tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library(path, library):
    pairs, r = byte_pairs.BytePairs(path), random.Random(3)
    texts = ["".join(r.choices(SIGNS, k=r.randrange(60))) for _ in range(3000)]
    texts += ["a" * 30_000, "ab" * 9_999, "=" * 5_001, "\n" * 777 + "x", "<|endoftext|>", "pneumonoultramicroscopic" * 50]
    for text, ids in zip(texts, pairs.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text), text[:80]
        assert pairs.decode(ids.tolist()) == text.encode()


def test_leftmost_of_equal_pairs_merges_first():
    ranks = byte_pairs.Ranks({bytes([b]): b for b in range(256)} | {b"aa": 300, b"aaa": 301})
    found = [list(memoryview(ids).cast("i")) for ids in ranks.encode([b"aaaaa", b"baaaab", b"a"])]
    assert found == [[300, 301], [98, 300, 300, 98], [97]]


def test_full_memory_is_emptied(path, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_PIECES", 3)
    monkeypatch.setattr(byte_pairs, "BLOCK", 1)
    pairs = byte_pairs.BytePairs(path)
    texts = ["sandstone marmalade", "gooseberry lanterns", "sandstone buttercups", ""]
    assert [ids.tolist() for ids in pairs.encode(texts)] == [library.encode_ordinary(t) for t in texts]
    assert len(pairs.known) <= 3


def test_documents(spark, tmp_path, path, library):
    # Rows made up for the test: NULL, empty, repeated and long texts, and a column named like a result.
    rows = [(1, "Plain words, twice.", 5), (1, "Plain words, twice.", 5), (2, None, 6), (3, "", 7), (None, "été " * 30_000, 8)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(f"{tmp_path}/documents.parquet")
    found = byte_pairs.token_round_trip(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        shown = " ".join(map(str, ids)).encode()
        expected.append((doc_id, len(ids), hashlib.sha256(shown).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_pairs.token_round_trip(spark, str(tmp_path)).collect() == []
