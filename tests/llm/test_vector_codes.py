"""Vector codes against k-means that compares every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skein.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def compared_with_all(x: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = x.shape[1] // parts
    cut = x.reshape(len(x), parts, width)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((cut[:, :, None] - books) ** 2).sum(3)  # vector, part, entry
        codes = distances.argmin(2)
        if not last:
            for part, entry in {(p, e) for row in codes for p, e in enumerate(row)}:
                members = cut[codes[:, part] == entry, part]
                books[part, entry] = members.sum(0) // len(members)
    return codes, distances.min(2).sum(1), books


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_same_as_comparing_everything(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 300)
    r = np.random.default_rng(4)
    x = (r.normal(size=(12, 16))[r.integers(0, 12, 900)] + spread * r.normal(size=(900, 16))).astype(np.float32)
    x[400:500] = x[:100]  # equal vectors, so ties and entries without members
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(x)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), 4, 40, 3)
    codes, error, expected = compared_with_all(np.floor(x.astype(float) * 1024).astype(np.int64), 4, 40, 3)
    found = coded.orderBy("vec_id").collect()
    assert [r.codes for r in found] == codes.tolist()
    assert [r.error for r in found] == error.tolist()
    assert books.tolist() == expected.tolist()


def test_unusable_vectors_and_labels(spark, tmp_path):
    # Rows made up for the test.
    good = [(5, [0.5, -0.25, 0.0, 1.0], None), (3, [0.5, -0.25, 0.0, 1.0], None), (None, [0.1] * 4, 1), (3, [0.5, -0.25, 0.0, 1.0], None)]
    bad = [(1, None, 1), (2, [None, 0.0, 0.0, 0.0], 1), (7, [math.nan] * 4, 1), (8, [math.inf, 0.0, 0.0, 0.0], 1), (9, [], 1)]
    spark.createDataFrame(good + bad, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id or 0, r.code, r.error, r.label_error) for r in found) == [
        (0, "03030303", 0, 0), (3, "00000000", 0, 0), (3, "00000000", 0, 0), (5, "00000000", 0, 0),
    ]


def test_no_vectors(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert coded.collect() == [] and books.size == 0
