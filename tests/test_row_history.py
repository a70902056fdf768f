"""Row versions against applying the log transaction by transaction."""

from __future__ import annotations

import pytest

from skein.operators import cdc as C

LOG = "source string, seq bigint, rec_type int, txn_id int, table_id int, epoch_s bigint, row map<string,string>"


def plain_history(changes: list) -> list[tuple]:
    """(source, table_id, key, commit_seq, seq, end_commit_seq) of every version."""
    out, tables, by_commit = [], {}, {}
    for r in changes:
        by_commit.setdefault((r.source, r.at.commit_seq), []).append(r)
    for (source, commit), records in sorted(by_commit.items(), key=lambda x: (x[0][0] or "", x[0][1])):
        before = {t: dict(rows) for t, rows in tables.items()}
        touched = set()
        for r in sorted(records, key=lambda r: r.at.seq):
            rows = tables.setdefault((source, r.table_id), {})
            if r.rec_type == C.TRUNCATE:
                touched |= {((source, r.table_id), k) for k in rows}
                rows.clear()
            elif r.key is not None:
                touched.add(((source, r.table_id), tuple(r.key)))
                rows.pop(tuple(r.key), None)
                if r.rec_type in (C.INSERT, C.UPDAFT):
                    rows[tuple(r.key)] = (commit, r.at.seq)
        for table, key in touched:
            if key in before.get(table, {}):
                out.append((*table, "|".join(key), *before[table][key], commit))
    return out + [(*table, "|".join(key), *at, None) for table, rows in tables.items() for key, at in rows.items()]


def test_one_transaction_shows_as_a_whole(spark):
    steps = [  # made up: record type, transaction, id
        (1, 1, None), (40, 1, "a"), (43, 1, "a"), (40, 1, "b"), (41, 1, "b"), (2, 1, None), (1, 2, None), (40, 2, "c"), (119, 2, None),
        (40, 2, "d"), (2, 2, None), (1, 3, None), (40, 3, "d"), (3, 3, None), (1, 4, None), (43, 4, "d"), (2, 4, None),
    ]
    rows = [("s", i, kind, txn, 101, i, {"id": key} if key else None) for i, (kind, txn, key) in enumerate(steps)]
    tables = spark.createDataFrame([(101, "t", None)], "table_id int, table_name string, columns array<string>")
    found = C.row_history(C.keyed_changes(spark.createDataFrame(rows, LOG), tables, {101: ["id"]})).collect()
    assert sorted((r.row_key, r.seq, r.commit_seq, r.end_commit_seq) for r in found if r.end_commit_seq) == [("a", 2, 5, 10), ("d", 9, 10, 16)]
    assert [(r.row_key, r.seq, r.valid_to) for r in found if not r.end_commit_seq] == [("d", 15, None)]
