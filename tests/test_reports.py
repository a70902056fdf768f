"""Replica tables, lab results, patient merges, incidents, path conditions and early stream chunks.

All messages, logs and documents are made up for the tests.
"""

from __future__ import annotations

import pytest

from skein.functions import xmltools as X
from skein.operators import cdc as C
from skein.operators import hl7_reports as R
from skein.operators.incidents import incident_history

CHANGES = "source string, seq long, rec_type int, txn_id int, table_id int, epoch_s long, row map<string,string>"


def _current(spark, log):
    tables = spark.createDataFrame([(1, "a", ["id", "v"]), (2, "b", None)], "table_id int, table_name string, columns array<string>")
    changes = C.keyed_changes(spark.createDataFrame(log, CHANGES), tables, {1: ["id"], 2: ["x", "y"]})
    return changes, {(r.source, r.table_id, r.row_key): (r.commit_seq, r.seq, r.row) for r in C.current_rows(changes).collect()}


def test_replica_applies_changes_in_commit_order(spark):
    log = [
        ("s", 1, 1, 7, None, 0, None), ("s", 2, 1, 8, None, 0, None),
        ("s", 3, 40, 7, 1, 0, {"id": "1", "v": "late commit", "z": "0"}),
        ("s", 4, 40, 8, 1, 0, {"id": "1", "v": "early commit"}),
        ("s", 5, 40, 8, 1, 0, {"id": "2", "v": "stays"}),
        ("s", 6, 40, 8, 1, 0, {"id": None, "v": "no key"}), ("s", 7, 43, 8, 1, 0, None),
        ("s", 8, 2, 8, None, 0, None), ("s", 9, 2, 7, None, 0, None),
        # A key changed by an update: the image before removes the old row.
        ("s", 10, 1, 7, None, 0, None), ("s", 11, 42, 7, 1, 0, {"id": "2"}), ("s", 12, 43, 7, 1, 0, {"id": "3", "v": "moved"}),
        ("s", 13, 2, 7, None, 0, None),
        ("s", 14, 1, 7, None, 0, None), ("s", 15, 40, 7, 1, 0, {"id": "9"}), ("s", 16, 3, 7, None, 0, None),
        ("t", 1, 1, 7, None, 0, None), ("t", 2, 40, 7, 2, 0, {"x": "a|b", "y": "c"}), ("t", 3, 40, 7, 2, 0, {"x": "a", "y": "d"}),
        ("t", 4, 119, 7, 2, 0, None), ("t", 5, 40, 7, 2, 0, {"x": "a", "y": "b"}), ("t", 6, 40, 7, 3, 0, {"id": "1"}),
        ("t", 7, 2, 7, None, 0, None),
    ]
    changes, rows = _current(spark, log)
    assert rows == {
        ("s", 1, "1"): (9, 3, {"id": "1", "v": "late commit"}),
        ("s", 1, "3"): (13, 12, {"id": "3", "v": "moved"}),
        ("t", 2, "a|b"): (7, 5, {"x": "a", "y": "b"}),
    }
    assert changes.where("key is null and rec_type != 119").count() == 2
    assert _current(spark, [])[1] == {}


def _messages(spark, bodies):
    rows = [(f"m{i}", f"2026-03-{i + 1:02d}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows + rows[:1], "msg_id string, received_at string, body string").withColumn(
        "received_at", X.F.col("received_at").cast("timestamp")
    )


def test_lab_results_take_the_nearest_patient_and_test(spark):
    body = "\r".join([
        "MSH|^~\\&|L", "OBX|1|ST|A^first||x\\F\\y", "PID|1||P1^^H~P2", "OBR|1|||GLU^Glucose", "OBX|1|NM|G^Glucose||5.40|mg",
        "OBX|2|NM|G||high", "PID|2||P3", "OBX|1|NM|H||-.5", "MRG|P4", "OBR|2||", "OBX",
    ])
    rows = R.lab_results(_messages(spark, [body, None, ""])).orderBy("seg_no").collect()
    assert [tuple(r)[3:] for r in rows] == [
        (None, None, "A", "first", "ST", "x|y", None, None),
        ("P1", "GLU", "G", "Glucose", "NM", "5.40", "mg", 5.4),
        ("P1", "GLU", "G", None, "NM", "high", None, None),
        ("P3", None, "H", None, "NM", "-.5", None, -0.5),
        ("P4", None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize("length", [1, 2, 9])
def test_merges_are_followed_to_the_survivor(spark, length):
    def merge(old, new, event="A40"):
        return f"MSH|^~\\&|A|B|C|D|1||ADT^{event}|1\rPID|1||{new}^x\rMRG|{old}"

    chain = [merge(f"c{i}", f"c{i + 1}") for i in range(length)]
    odd = [merge("x", "y"), merge("y", "x"), merge("z", "x"), merge("q", "q"), merge("", "q"), merge("w", "q", "A08"), merge("r", "s"), merge("r", "t")]
    merges = R.latest_merges(_messages(spark, chain + odd))
    rows = {r.retired_id: (r.survivor_id, r.merges) for r in R.surviving_identifiers(merges, lambda df: df.checkpoint()).collect()}
    expected = {f"c{i}": (f"c{length}", length - i) for i in range(length)}
    assert rows == expected | {"x": (None, None), "y": (None, None), "z": (None, None), "r": ("t", 1)}


def test_incidents_follow_the_latest_list(spark):
    def listed(*items):
        return "<incidents>" + "".join(f'<incident id="{i}"><road>{r}</road><severity>{s}</severity></incident>' for i, r, s in items) + "</incidents>"

    rows = [
        ("u", 1, "2026-03-01", 200, listed((1, "A", "2"), (1, "B", "x"), ("k", "C", "1"))),
        ("u", 1, "2026-03-02", 200, listed((2, " A ", "3"))), ("u", 1, "2026-03-02", 200, listed((2, " A ", "3"))),
        ("u", 1, "2026-03-03", 500, listed((1, "D", "4"))), ("u", 1, "2026-03-04", 200, "<incidents>"),
        ("v", 1, "2026-03-01", 200, listed((1, "E", "5"))), ("v", 2, "2026-03-01", 200, "<incidents/>"), ("v", 3, "2026-03-01", 200, None),
    ]
    df = spark.createDataFrame(rows, "url string, attempt int, fetched_at string, status int, body string")
    out = incident_history(df.withColumn("fetched_at", X.F.to_timestamp("fetched_at")))
    got = {(r.url, r.incident_id): (r.road, r.severity, r.description, r.first_seen.day, r.last_seen.day, r.polls, r.active) for r in out.collect()}
    assert got == {
        ("u", 1): ("B", None, None, 1, 1, 1, False), ("u", 2): (" A ", 3, None, 2, 2, 1, True),
        ("v", 1): ("E", 5, None, 1, 1, 1, False),
    }


@pytest.mark.parametrize(("expr", "holds"), [
    ("/order/q > 3", True), ("/order[q>5]", False), ("/order[q>3 and @a='x:y']", True), ("count(//q) = 2", True),
    ("contains(/order/t, 'b & c') or false()", True), ("/order/n:t", True), ("/order/m", False), ("/order/*[5]", False),
    ("not(/order/n:t = 'é')", False), ("child::order/child::q", True),
])
def test_path_conditions(spark, expr, holds):
    doc = '<?xml version="1.0" encoding="ISO-8859-1"?><order a="x:y" xmlns:k="urn:n"><q>1</q><q>4</q><t>a b &amp; c</t><k:t>é</k:t></order>'
    df = spark.createDataFrame([(doc,), ("<a><b>",), (None,)], "body string")
    rows = df.select(X.xpath_test(df.body, expr, {"n": "urn:n"}).alias("r")).collect()
    assert [r.r for r in rows] == [holds, None, None]


def test_unknown_prefix_is_refused(spark):
    with pytest.raises(ValueError, match="prefix"):
        X.xpath_test(X.F.col("body"), "/p:order")
