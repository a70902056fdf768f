"""Filtering and mixing leave all columns as they are, whatever their names (rows made up for the test)."""

from __future__ import annotations

import pytest

from skein.llm import mixing, toxicity

CLEAN, RUDE = "tin copper lamp river stone glass", "you grumbleface oaf"
SCHEMA = "doc_id long, text string, score string, times string, text_key string, copy int, document string, label int"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"{CLEAN} {i} {RUDE if i % 3 == 0 else CLEAN}", "s", "t", "k", i, "d", 7) for i in range(90)]
    return spark.createDataFrame([*rows, (900, None, "s", "t", "k", 900, "d", 7), (None, "", "s", "t", "k", None, "d", 7)], SCHEMA)


def test_toxic_documents_go(spark, documents):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(documents, labels)
    assert kept.schema == documents.schema
    expected = documents.where("doc_id is null or doc_id % 3 <> 0 or doc_id = 900").collect()
    assert sorted(kept.where("doc_id is null or doc_id <> 900").collect(), key=str) == sorted((r for r in expected if r.doc_id != 900), key=str)
    assert toxicity.without_toxic(documents.limit(0), labels).collect() == []


def test_mixture_repeats_whole_rows(spark, documents):
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int")
    more = mixing.mixed(documents, labels, {"good": 0.5, "poor": 0.5})
    assert more.schema == documents.schema
    assert more.count() > documents.count() and set(more.collect()) == set(documents.collect())
    assert mixing.mixed(documents.limit(0), labels).collect() == []


def test_learning_sample_is_bounded(spark, documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    rows = toxicity.training_rows(documents, labels, 5)
    assert sorted(r.label for r in rows.collect()) == [0] * 5 + [1] * 5
