"""Corpus operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import (
    decontamination, licences, mixing, page_text, repeated_spans, similarity_join, site_text, threads, token_files, toxicity,
    vector_search,
)

WORDS = "the of and tin copper lamp river stone glass ünder été bird seven eight moss rope field cloud paper night".split()
DOCS = "doc_id long, text string, lang string, class_id string, score string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Prose with exact and near copies, a passage in many texts, short, empty, NULL and long texts and a repeated row."""
    rows = [prose(i, 60 + 7 * i) for i in range(30)]
    for i in range(12):
        words = rows[i].split()
        words[5] = "changed"
        rows.append(" ".join(words))
    shared = prose(99, 90)
    rows += [prose(200 + i, 20) + " " + shared + " " + prose(300 + i, 15 * i) for i in range(12)]
    rows += [rows[3], rows[3].upper(), "", None, " \n\t", "one two", "One  two", "a", prose(7, 9000), "x\x00y z", "> <b>&amp;"]
    return [(i, t) for i, t in enumerate(rows)] + [(0, rows[0])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "mine", "mine") for i, t in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lowered(text: str | None) -> bytes:
    return bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())


def test_similar_documents(documents, texts, empty):
    sets = {}
    for i, t in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", lowered(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = similarity_join.similar_documents(documents).collect()
    assert len(got) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), parent[i]) for i, s in sets.items()}
    assert similarity_join.similar_documents(empty).count() == 0
    kept = similarity_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({p for p in parent.values()})


def test_texts_without_ids_link_others(spark):
    words = [f"w{i}" for i in range(400)]
    changed = lambda *at: " ".join("x" if i in at else w for i, w in enumerate(words))
    # 1 and 2 are each near the text without an id, but not near each other.
    ends = changed(*range(10, 80, 10)), changed(*range(200, 270, 10))
    rows = [(1, ends[0]), (None, changed()), (2, ends[1])]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(396)} for _, t in rows]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(sets[0], sets[1]) >= 0.8 and alike(sets[1], sets[2]) >= 0.8 > alike(sets[0], sets[2])
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in got] == [1, 1, 1]


def test_family_around_the_threshold(spark):
    """Copies with so many edits that some are too far from every central text and only linked to each other."""
    r = random.Random(5)
    rows = []
    for n in (45, 130):
        base = [f"w{r.randrange(10**6)}" for _ in range(n)]
        parents = [base]
        for _ in range(110):
            words = list(r.choice(parents[:6]))
            for _ in range(r.randint(1, max(2, n // 40))):
                words[r.randrange(n)] = f"v{r.randrange(10**6)}"
            parents.append(words)
        rows += [" ".join(w[: r.choice([n, n, n - n // 6])]) for w in parents]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, rows)]
    parent = list(range(len(sets)))
    changed = True
    near = [[b for b in range(len(sets)) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])] for a in range(len(sets))]
    while changed:
        low = [min(parent[b] for b in near[a]) for a in range(len(sets))]
        changed, parent = low != parent, low
    assert 4 < len(set(parent)) < 200
    got = similarity_join.similar_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(parent))


@pytest.mark.parametrize("length", [400, 40])
def test_remove_repeated(documents, texts, empty, length):
    raws = [(i, (t or "").encode()) for i, t in texts]
    seen: dict[bytes, int] = {}
    for _, b in raws:
        for k in range(len(b) - length + 1):
            seen[b[k : k + length]] = seen.get(b[k : k + length], 0) + 1
    want = []
    for i, b in raws:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        want.append((i, bytes(np.frombuffer(b, np.uint8)[~gone])))
    got = repeated_spans.remove_repeated(documents, length).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == sorted(want)
    assert repeated_spans.remove_repeated(empty).count() == 0


def test_large_groups_are_compared_by_string_hashes(documents, monkeypatch):
    usual = sorted((r.doc_id, bytes(r.kept)) for r in repeated_spans.remove_repeated(documents).collect())
    monkeypatch.setattr(repeated_spans, "GROUP", 2)
    assert sorted((r.doc_id, bytes(r.kept)) for r in repeated_spans.remove_repeated(documents).collect()) == usual


def test_frequent_strings_are_not_gathered(spark, documents, monkeypatch):
    """A line that fills many texts, made up for the test: its anchors stay in the tasks that found them."""
    usual = sorted((r.doc_id, bytes(r.kept)) for r in repeated_spans.remove_repeated(documents, 40).collect())
    monkeypatch.setattr(repeated_spans, "FREQUENT", 3)
    for group in (repeated_spans.GROUP, 2):
        monkeypatch.setattr(repeated_spans, "GROUP", group)
        assert sorted((r.doc_id, bytes(r.kept)) for r in repeated_spans.remove_repeated(documents, 40).collect()) == usual

    tables = {}
    stored = repeated_spans.stored

    def watched(df, name):
        tables[name] = stored(df.withColumn("task", F.spark_partition_id()), name)
        return tables[name].drop("task")

    monkeypatch.setattr(repeated_spans, "stored", watched)
    monkeypatch.setattr(repeated_spans, "FREQUENT", 1000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.range(64, numPartitions=8).select(F.col("id").alias("doc_id"), F.expr("repeat('-- cut here --\n', 400)").alias("text"))
        assert {bytes(r.kept) for r in repeated_spans.remove_repeated(lines).collect()} == {b""}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sizes = [r["count"] for r in tables["repeated-anchors"].groupBy("task").count().collect()]
    assert sum(sizes) > 2000 and max(sizes) < sum(sizes) / 4


def test_contaminated_documents(spark, documents, texts, empty):
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    items = [(1, " ".join(texts[45][1].split()[30:60])), (2, "one, TWO"), (3, None), (4, "!"), (11, "seven eight moss"), (2, "one two"), (None, "a")]
    spans = {}
    for item, t in items:
        w = words(t)
        for k in range(max(0, len(w) - min(10, len(w)) + 1) if w and item else 0):
            spans.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    want = []
    for i, t in texts:
        w, hit, found = words(t), set(), set()
        for n in {len(s) for s in spans}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in spans:
                    hit |= set(range(k, k + n))
                    found |= spans[tuple(w[k : k + n])]
        want.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, decontamination.contaminated_documents(documents, benchmark).collect())) == sorted(want)
    assert decontamination.contaminated_documents(empty, benchmark).count() == 0
    assert decontamination.contaminated_documents(documents, benchmark.limit(0)).where("contaminated").isEmpty()


def test_toxicity_on_held_out_rows(spark, empty):
    # Made-up insults stand for toxic language.
    rows = [(i, prose(i, 80) + (" you grumbleface oaf " if i % 3 == 0 else " ") + prose(-i, 40), int(i % 3 == 0)) for i in range(300)]
    rows += [(900, None, None), (901, "", 0)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = toxicity.toxicity(docs, labels).collect()
    truth = {i: y for i, _, y in rows}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert np.mean([r.predicted == truth[r.doc_id] for r in got if r.held_out and r.doc_id < 900]) > 0.97
    assert toxicity.toxicity(docs, labels.limit(0)).where("predicted = 1").isEmpty()
    assert toxicity.toxicity(empty, labels).count() == 0


def test_conversations(spark):
    # Made-up mail: 1 answers 0, 2 answers 1 and quotes both, 3 answers 0 again, 4 quotes a message nobody has.
    mail = [
        (1, 0, "user", "Is the lamp on? I can't see it."),
        (1, 1, "assistant", "They wrote:\n> Is the lamp on?\n> I can't  see it.\nIt is off."),
        (1, 2, "user", "> > Is the lamp on? I can't see it.\n> It is off.\nThen light it."),
        (1, 3, "assistant", "> I can't see it.\nLook again."),
        (1, 4, "user", "> Where is the boat?\nHere."), (1, 5, None, None), (1, 4, "user", "> Where is the boat?\nHere."),
        (None, 0, "user", "Alone."), (2, None, "user", "Lost."),
    ]
    got = threads.conversations(spark.createDataFrame(mail, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.turn): (r.thread, r.position, r.reply_to, r.depth, r.text) for r in got} == {
        (1, 0): (0, 1, None, 0, "Is the lamp on? I can't see it."), (1, 1): (0, 2, 0, 1, "It is off."),
        (1, 3): (0, 3, 0, 1, "Look again."), (1, 2): (0, 4, 1, 2, "Then light it."), (1, 4): (4, 1, None, 0, "Here."),
        (1, 5): (5, 1, None, 0, ""), (None, 0): (0, 1, None, 0, "Alone."),
    }
    assert len(got) == 7


def test_replies_to_deeper_quotations(spark):
    # Made-up mail: what 2 answers has no text, so only the message quoted within it is known.
    mail = [(1, 0, "user", "Is the lamp on?"), (1, 1, "assistant", None), (1, 2, "user", "> It is off.\n> > Is the lamp on?\nThen light it.")]
    got = threads.conversations(spark.createDataFrame(mail, "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: (r.thread, r.reply_to) for r in got} == {0: (0, None), 1: (1, None), 2: (0, 0)}


def test_page_text(spark):
    menu = "home news about contact help terms privacy jobs"
    pages = [
        (1, "http://a.example/1", f"<nav>{menu}</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four <b>five</b><div class='comments'>me!</div></article><footer>x</footer>"),
        (2, "http://a.example/2", "<script>var a = '<p>no</p>'</script><main><p>only <!-- not --> this &eacute;</main>"),
        (3, "http://b.example/1", f"<p>{menu}</p><p>first story</p>"), (4, "http://b.example/2", f"<p>{menu}</p><p>second story</p>"),
        (5, "http://c.example/2", f"<p>{menu}</p>"), (6, None, None), (7, "", ""), (3, "http://b.example/1", f"<p>{menu}</p><p>first story</p>"),
    ]
    got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == sorted((i, t, len(t)) for i, t in [
        (1, "A & B\none two three\nfour five"), (2, "only this é"), (3, "first story"), (3, "first story"), (4, "second story"),
        (5, menu), (6, ""), (7, ""),
    ])


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_text_that_most_pages_of_a_site_share(spark, coalesce):
    """Made-up sites, with and without marked articles, against a count of every run of words."""
    r = random.Random(4)
    pages = []
    for site, n, tags in [("a", 90, "<div>{}</div>"), ("b", 90, "<article>{}</article>"), ("c", 12, "<article>{}</article>"), ("d", 5, "<div>{}</div>"), ("e", 1, "<div>{}</div>")]:
        notice, story, rare = prose(ord(site), 25), prose(1000 + ord(site), 40), prose(2000 + ord(site), 12)
        for i in range(n):
            blocks = [prose(r.randrange(10**6), r.randrange(1, 60)) for _ in range(3)]
            if r.random() < 0.7:
                blocks[1] += " " + notice
            if r.random() < 0.3:
                blocks.insert(1, story)  # a copied passage, which stays
            if i % 2:
                blocks.append(rare)
            pages.append((len(pages), f"http://{site}.example/{i}", tags.format("".join(f"<p>{b}</p>" for b in blocks))))
        pages += [(len(pages) + i, *pages[-1][1:]) for i in range(n)]  # copies of one page

    want, removed = {}, set()
    for site in "abcde":
        texts = {i: [b.split() for b in re.findall("<p>(.*?)</p>", h)] for i, u, h in pages if u.startswith(f"http://{site}.")}
        different = {" ".join(sum(t, [])) for t in texts.values()}
        spans = lambda words: [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        found = [s for t in different for s in set(spans(t.split()))]
        count = {s: 0 for s in found}
        for s in found:
            count[s] += 1
        least = 20 if site in "bc" else 2
        for i, blocks in texts.items():
            gone = {k + j for k, s in enumerate(spans(sum(blocks, []))) if count[s] >= least and 2 * count[s] > len(different) for j in range(8)}
            place = iter(range(10**6))
            kept = [" ".join(w for w in b if next(place) not in gone) for b in blocks]
            want[i] = "\n".join(b for b in kept if b)
            removed |= {site} if gone else set()
    assert removed == {"a", "b", "d"}

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.page_id: r.text for r in got} == want and len(got) == len(pages)


def test_suffix_array():
    r = random.Random(5)
    words = [r.randrange(3) for _ in range(300)]
    for depth in (1, 3, 8):
        order, rank = site_text.suffix_array(np.array(words, np.uint64), depth)
        heads = [tuple(words[i : i + depth]) for i in range(len(words))]
        assert order.tolist() == sorted(range(len(words)), key=lambda i: (heads[i], i))
        assert rank[order].tolist() == [sorted(set(heads)).index(heads[i]) for i in order]


def test_token_files_round_trip(documents, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    want, start = [], 0
    for i, t in sorted(texts, key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END_ID]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_index(documents).collect())) == sorted(want)
    assert token_files.token_index(empty).count() == 0


def test_words_are_encoded_like_texts():
    import pyarrow as pa

    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    odd = ["it's DON'T!", "Ça,va", "ΣΑΣ", "<|endoftext|>x a", "naïve…! .,", "İstanbul", "éte", "日本語 テキスト", "x²y A1b2", "''s", "한국어", "ﬁn ſs", None]
    ids, counts = encoder.encode(pa.array(odd))
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_nearest_vectors(spark):
    r = np.random.default_rng(5)
    rows = [(i, [float(x) for x in r.integers(-2, 3, 20) / 3]) for i in range(300)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 20), (403, []), (404, [float("inf")]), (0, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array([v for _, v in rows[:300]])).astype(int)
    want = []
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        best = sorted((-score[i], i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == want
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_rates_meet_targets(spark, empty):
    rows = [(i, prose(i, 50)) for i in range(200)] + [(i, "## 12 | 55 | 90 ** " * 10) for i in range(200, 260)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "prose" if i < 200 else "tables") for i in range(0, 260, 4)] + [(1, None)], "doc_id long, domain string")
    got = mixing.document_rates(docs, labelled, {"prose": 1, "tables": 1}).cache()
    share = got.selectExpr("sum(rate * tokens * domains['tables']) / sum(rate * tokens) as s", "min(rate) as low").first()
    assert got.count() == len(rows) and abs(share.s - 0.5) < 0.01 and share.low >= 0
    kept = mixing.document_rates(docs, labelled, {"prose": 1, "tables": 1}, least=1.0)
    assert kept.selectExpr("min(rate) as low").first().low >= 1
    assert mixing.document_rates(docs, labelled.limit(0), {"prose": 1}).where("rate != 1").isEmpty()
    assert mixing.document_rates(empty, labelled, {"prose": 1}).count() == 0


def test_rare_domains_meet_targets(spark):
    rows = [(i, prose(i, 50)) for i in range(2000)] + [(i, "## 12 | 55 | 90 ** " * 4) for i in range(2000, 2004)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "prose" if i < 2000 else "tables") for i in range(0, 2004, 2)], "doc_id long, domain string")
    for least in (0.0, 1.0):
        got = mixing.document_rates(docs, labelled, {"prose": 0.9, "tables": 0.1}, least=least)
        share = got.selectExpr("sum(rate * tokens * domains['tables']) / sum(rate * tokens) as s", "min(rate) as low").first()
        assert abs(share.s - 0.1) < 0.002 and share.low >= least
    with pytest.raises(ValueError, match="wanted shares"):
        mixing.document_rates(docs, labelled, {"tables": 1}, least=1.0)


def test_domains_of_held_out_texts(spark):
    # Made-up poor texts: shouted, of few words repeated, or with marks after every word.
    spoil = [str.upper, lambda t: " ".join(t.split()[:3] * 20), lambda t: t.replace(" ", "## ")]
    rows = [(i, spoil[i // 8 % 3](prose(i, 60)) if i % 8 == 0 else prose(i, 30 + i)) for i in range(480)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    truth = {i: "poor" if i % 8 == 0 else "good" for i, _ in rows}
    labelled = spark.createDataFrame([(i, d) for i, d in truth.items() if i // 24 % 2], "doc_id long, domain string")
    got = [r for r in mixing.document_rates(docs, labelled, {"good": 0.9, "poor": 0.1}).collect() if not r.doc_id // 24 % 2]
    assert np.mean([(r.domains["poor"] > 0.5) == (truth[r.doc_id] == "poor") for r in got]) > 0.98
    poor = sum(r.tokens for r in got if truth[r.doc_id] == "poor")
    assert abs(sum(r.tokens * r.domains["poor"] for r in got) - poor) < 0.01 * sum(r.tokens for r in got)


def test_licence_notices(spark, texts, empty):
    notices = [
        (1, prose(1, 40) + "\nReleased under the MIT License.\n" + prose(2, 30), 1, "mit"), (2, "Licensed under CC BY-NC 4.0.", 0, "cc-by-nc"),
        (3, "\n\nThis work is licensed under the GNU General Public License, version 3.", 2, "gpl"),
        (4, "We have a licence to drive under the bridge.", None, None), (5, None, None, None),
    ]
    rows = [(i, t) for i, t, _, _ in notices] + [(100 + i, t) for i, t in texts]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.licence) for r in got) == [(i, p, x) for i, _, p, x in notices if x]
    assert licences.licence_notices(empty).count() == 0


def test_licences_of_all_kinds(spark):
    notices = [
        ("All rights reserved.", {"reserved"}), ("SPDX-License-Identifier: MIT", {"mit"}), ("# SPDX-License-Identifier: (Zlib OR Apache-2.0)", {"unknown", "apache"}),
        ("Licensed under the ISC license.", {"isc"}), ("Released under the Eclipse Public License 2.0.", {"epl"}),
        ("This is free and unencumbered software released into the public domain.", {"unlicense"}),
        ("Released under the Zlib License.", {"unknown"}), ("Copyright (c) 2020 A. Writer", {"unknown"}),
        ("They met under the terms of the treaty.", set()), ("Her licence to fish ran out.", set()),
    ]
    rows = [(i, t) for i, (t, _) in enumerate(notices)] + [(100 + i, prose(i, 40)) for i in range(50)]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(i, x) for i, (_, own) in enumerate(notices) for x in own}


def test_licences_within_longer_lines(spark):
    notices = [
        ("This library parses dates and was written over two summers by volunteers. Released under the MIT License.", {"mit"}),
        ("A small parser of dates, written by volunteers over two summers and released under the MIT License in spring after long talks", {"mit"}),
        (prose(1, 60) + " Licensed under the Apache License, Version 2.0. All rights reserved. " + prose(2, 60), {"apache", "reserved"}),
    ]
    rows = [(i, t) for i, (t, _) in enumerate(notices)] + [(100 + i, prose(i, 40)) for i in range(50)]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(i, x) for i, (_, own) in enumerate(notices) for x in own}


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns, name
        assert after.select("doc_id").distinct().count() > 0.8 * docs.count(), name
    final = corpus_pipeline.run(spark, small_dir).agg(F.count("*"), F.sum("n_tokens"), F.max(F.col("start") + F.col("n_tokens"))).first()
    assert final[0] and final[1] == final[2]
