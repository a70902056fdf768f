"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over hashed word n-grams names the licence family of
each paragraph, or ``unknown``.  It learns from fragments of the notices below
and from paragraphs of the corpus itself as examples of ordinary text; its
threshold is the lowest probability that ordinary paragraphs kept back from
training don't reach.  A comparison with the notices of the predicted family
then confirms each finding.

Lines that speak of licences or rights are also read in parts: each stretch of
a sentence that follows the wording of notices is classified by itself, so the
text around a notice doesn't hide it.  Licence identifiers are read as such, and
what grants or reserves rights under no known licence is ``unknown``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import text as T
from skein.plans.common import table

#: Usual wording of notices, by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Distributed under the Apache License 2.0.", "Released under the Apache 2.0 license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Licensed under the BSD 3-Clause License.", "Released under the BSD 2-Clause License.", "Distributed under the terms of the BSD license.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0.",
        "Released under CC BY-SA 4.0.", "Licensed under the Creative Commons Attribution-ShareAlike 3.0 License.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.", "Released under CC BY-NC-SA 4.0.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released under CC0 1.0.", "Licensed under the Creative Commons Zero v1.0 Universal license.",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
        "Licensed under the Eclipse Public License, version 2.0.", "Released under the EPL 2.0.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL v3.",
        "Released under the GNU Lesser General Public License, version 2.1.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.", "Licensed under the ISC license.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
        "Released under the MIT License.", "Licensed under the MIT license.", "Distributed under the terms of the MIT License.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "reserved": ["All rights reserved."],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.", "Released under the Unlicense.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
}
#: Families of the identifiers in SPDX lines, by how these start; the first that fits counts.
IDENTIFIERS = {
    "apache": "apache", "bsd": "bsd", "0bsd": "bsd", "cc-by-nc": "cc-by-nc", "cc-by": "cc-by", "cc0": "cc0", "epl": "epl", "gpl": "gpl",
    "lgpl": "gpl", "agpl": "gpl", "isc": "isc", "mit": "mit", "mpl": "mpl", "unlicense": "unlicense",
}
#: Versions say nothing about the family.
VERSIONS = [f"{before}{a} {b}" for before in ("", "version ", "v ", "license ") for a in range(5) for b in range(5)]
#: Paragraphs of the corpus used as ordinary text: those of the documents with the lowest hashes of their ids.
ORDINARY_DOCUMENTS = 500
CELLS = 1 << 18
#: Least share of a paragraph's word pairs that a confirmed finding has in common with its family's notices.
CONFIRMED = 0.5

_SPEAKS = re.compile(rb"licen[cs]|copyright|\xc2\xa9|\(c\) ?\d{4}|permi(?:ssion|tted)|redistribut|rights reserved|public domain|\bcc[ -]?(?:by|0)\b|\b[al]?gpl", re.I)
_IDENTIFIER = re.compile(r"SPDX-License-Identifier:\s*([\w.+() -]+)", re.I)
_SENTENCE_END = re.compile(r"""(?<=[.!?])["')]*\s+(?=["'(]*[A-Z\u00a9])""")
#: What grants or reserves rights, whatever the licence.
_GRANTS = re.compile(
    r"all rights reserved|(?:copyright|\u00a9|\(c\))\W{0,3}(?:\(c\)|\u00a9)?\s*\d{4}"
    r"|\b(?:licen[cs]ed|released|distributed|published|available|provided|covered|governed|subject)\s+(?:under|by|to)\b.{0,120}?\blicen[cs]e\b"
    r"|\blicen[cs]ed under\b|\bpermission\s+(?:is\s+)?(?:hereby\s+)?granted|\bredistribut\w+\b.{0,120}?\bpermitted"
    r"|\b(?:dedicated to|released into|placed in(?:to)?) the public domain", re.I | re.S,
)
_WORD = re.compile(r"[A-Za-z0-9]+")

_WORDS = T.byte_table(bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)))


def _features(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell) of every word and word pair, and how many each row has."""
    hashes, first = T.words(raw, at, _WORDS)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    pairs = T.grams(hashes, 2)
    inside = row[: len(pairs)] == row[1 : len(pairs) + 1]
    rows = np.concatenate([row, row[: len(pairs)][inside]])
    cells = np.concatenate([hashes, pairs[inside]]) >> np.uint64(64 - CELLS.bit_length() + 1)
    return rows, cells.astype(np.int64), np.bincount(rows, minlength=len(at) - 1)


def _paragraphs(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Offsets of the lines of all rows."""
    return T.distinct(np.concatenate([at, np.flatnonzero(raw == 10) + 1]))


@dataclass(frozen=True)
class Model:
    families: list[str]  # the first is "unknown"
    index: np.ndarray  # of each cell among the weights' rows; -1: not used
    weights: np.ndarray
    threshold: float

    def probabilities(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that have any word of a notice, with the probability of each family."""
        row, cell, size = _features(raw, at)
        which = self.index[cell]
        used = which >= 0
        rows = T.distinct(row[used])
        own = np.searchsorted(rows, row[used])
        scale = 1 / np.sqrt(size[rows])
        scores = np.stack([np.bincount(own, w[which[used]], minlength=len(rows)) * scale for w in self.weights[:-1].T], 1)
        scores = np.exp(scores + self.weights[-1] - (scores + self.weights[-1]).max(1, initial=-np.inf, keepdims=True))
        return rows, scores / scores.sum(1, keepdims=True)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return T.utf8(pa.array(texts, pa.string()))


def _fragments(notice: str) -> list[str]:
    """A notice, and its parts of at least six words, as notices are often cut or wrapped."""
    words = notice.split()
    return [notice] + [" ".join(words[a : a + n]) for n in (6, 9, 14, 20) for a in range(0, len(words) - n + 1, 2)]


def train(ordinary: list[str], notices: dict[str, list[str]] = NOTICES, steps: int = 300) -> Model:
    """Fit the classifier; every fourth ordinary paragraph is kept back to set the threshold."""
    families = ["unknown", *sorted(notices)]
    learned = [p for i, p in enumerate(ordinary) if i % 4]
    texts = learned + [f for name in families[1:] for n in notices[name] for f in _fragments(n)]
    labels = np.array([0] * len(learned) + [families.index(name) for name in families[1:] for n in notices[name] for _ in _fragments(n)])
    known = T.distinct(_features(*_joined([n for own in notices.values() for n in own]))[1])
    index = np.full(CELLS, -1, np.int64)
    index[known] = np.arange(len(known))
    row, cell, size = _features(*_joined(texts))
    used = index[cell] >= 0
    x = np.zeros((len(texts), len(known) + 1))
    np.add.at(x, (row[used], index[cell[used]]), 1 / np.sqrt(size[row[used]]))
    x[:, -1] = 1
    y = np.eye(len(families))[labels]
    each = 1 / np.bincount(labels, minlength=len(families)).clip(1)[labels]
    each = (each / each.sum())[:, None]
    w = old = np.zeros((x.shape[1], len(families)))
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - old)
        p = np.exp(x @ ahead - (x @ ahead).max(1, keepdims=True))
        slope = x.T @ (each * (p / p.sum(1, keepdims=True) - y)) + 1e-5 * ahead
        old, w = w, ahead - 2.0 * slope
    model = Model(families, index, w, 0.5)
    back = [p for i, p in enumerate(ordinary) if i % 4 == 0]
    marks = {" ".join(n.lower().split()) for own in notices.values() for n in own}
    rows, p = model.probabilities(*_joined([b for b in back if " ".join(b.lower().split()) not in marks]))
    highest = 1 - np.sort(p[:, 0])[max(0, len(p) // 1000)] if len(p) else 0.0
    return Model(families, index, w, float(min(0.9, max(0.5, highest))))


@dataclass(frozen=True)
class Wording:
    """Words and word pairs of the notices, as hashed cells."""

    of_family: dict[str, np.ndarray]
    pairs: np.ndarray  # of words, in any notice
    general: np.ndarray  # in notices of three families or more, or in versions

    @staticmethod
    def of(notices: dict[str, list[str]]) -> Wording:
        of_family = {name: T.distinct(_features(*_joined(own))[1]) for name, own in notices.items()}
        cells, families = np.unique(np.concatenate(list(of_family.values())), return_counts=True)
        general = np.concatenate([cells[families > 2], _features(*_joined(VERSIONS))[1]])
        return Wording(of_family, T.distinct(np.concatenate([_pairs(n) for own in notices.values() for n in own])), general)


def _pairs(text: str) -> np.ndarray:
    return T.grams(T.words(*_joined([text]), _WORDS)[0], 2)


def _classified(text: str, model: Model, wording: Wording) -> tuple[str, float, float, str] | None:
    """Licence, probability, likeness and text of what follows the notices of one family and has wording of its own."""
    raw, at = _joined([text])
    found, p = model.probabilities(raw, at)
    if not len(found) or 1 - p[0, 0] <= model.threshold:
        return None
    family = 1 + int(np.argmax(p[0, 1:]))
    cells = _features(raw, at)[1]
    known = np.isin(cells, wording.of_family[model.families[family]])
    # One word repeated is no notice.
    if known.mean() < CONFIRMED or len(T.distinct(cells[known])) < 2 or np.isin(cells[known], wording.general).all():
        return None
    return model.families[family], float(p[0, family]), float(known.mean()), text


def _stretches(sentence: str, wording: Wording) -> list[str]:
    """Parts of a sentence in which word pairs of notices follow each other with at most two others between."""
    words = list(_WORD.finditer(sentence))
    hits = np.flatnonzero(np.isin(_pairs(sentence), wording.pairs))
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 3) + 1) if len(hits) else []
    return [sentence[words[run[0]].start() : words[run[-1] + 1].end()] for run in runs]


def line_notices(line: str, model: Model, wording: Wording) -> list[tuple[str, float, float, str]]:
    """Licence, probability, likeness and text of the notices in a line, one for each licence."""
    found: dict[str, tuple[str, float, float, str]] = {}

    def add(notice: tuple[str, float, float, str]) -> None:
        if notice[0] not in found or notice[2] > found[notice[0]][2]:
            found[notice[0]] = notice

    for m in _IDENTIFIER.finditer(line):
        for name in re.split(r"\s+(?:or|and)\s+|[()]", re.sub(r"(?i)\s+with\s+[\w.-]+", "", m[1]), flags=re.I):
            if name.strip():
                family = next((f for start, f in IDENTIFIERS.items() if name.strip().lower().startswith(start)), "unknown")
                add((family, 1.0, 1.0, m[0].strip()))
    for sentence in _SENTENCE_END.split(_IDENTIFIER.sub(" ", line)):
        whole = _classified(sentence, model, wording)
        parts = [whole] if whole else [
            _classified(part, model, wording) for part in _stretches(sentence, wording) if _SPEAKS.search(part.encode())
        ]
        for notice in parts:
            if notice:
                add(notice)
        if not any(parts) and _GRANTS.search(sentence):
            add(("unknown", 1.0, 0.0, sentence.strip()))
    if not found or set(found) == {"unknown"}:
        whole = _classified(line, model, wording)
        return [whole] if whole else list(found.values())
    return list(found.values())


def licence_notices(documents: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per licence notice: doc_id, paragraph (line number from 0), licence, probability, likeness, text.

    Every line of every text in ``documents(doc_id, text)`` is classified.  A line
    with notices of several licences gives a row for each.
    ``likeness`` is the share of a notice's words and word pairs that stand in notices
    of the licence, at least ``CONFIRMED``.  Notices of no known licence are
    ``unknown``, with a likeness of 0, or 1 for an identifier.  Texts that are
    NULL or empty, and empty tables, give no rows; repeated rows give repeated results.
    """
    docs = documents.select("doc_id", "text")
    sample = docs.where("text is not null").orderBy(F.xxhash64("doc_id")).limit(ORDINARY_DOCUMENTS)
    # At most a few lines of each sampled document, so the driver gets a bounded number.
    lines = sample.select(F.explode(F.slice(F.split("text", "\n"), 1, 8)).alias("line")).select(F.substring("line", 1, 2000)).toArrow()
    ordinary = [p for p in lines.column(0).to_pylist() if not _SPEAKS.search(p.encode())]
    model = train(ordinary, notices)
    wording = Wording.of(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, at in T.blocks(batches, "text"):
            edges = _paragraphs(raw, at)
            found, p = model.probabilities(raw, edges)
            likely = set(found[1 - p[:, 0] > model.threshold].tolist()) if len(found) else set()
            speaks = np.array([m.start() for m in _SPEAKS.finditer(raw.tobytes())], np.int64)
            out = []
            for line in sorted(likely | set((np.searchsorted(edges, speaks, "right") - 1).tolist())):
                text = raw[edges[line] : edges[line + 1]].tobytes().decode("utf-8", "replace").strip()
                row = int(np.searchsorted(at, edges[line], "right")) - 1
                for notice in line_notices(text, model, wording):
                    out.append((row, line - int(np.searchsorted(edges, at[row])), *notice))
            if out:
                row, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(rest, (
                        pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string())))],
                    ["doc_id", "paragraph", "licence", "probability", "likeness", "text"],
                )

    return docs.mapInArrow(scan, "doc_id long, paragraph long, licence string, probability double, likeness double, text string")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(table(spark, data_dir, "documents"))
