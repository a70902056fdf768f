"""Properties of change-log classification on generated logs (all rows made up for the test)."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from skein.operators import cdc as C

SCHEMA = (
    "source string, seq bigint, rec_type int, txn_id int, table_id int, flags int, epoch_s bigint, user_id int, "
    "header_size int, payload_size int, scheme int, var_lengths array<int>, payload binary, row map<string,string>"
)
TYPES = [1, 1, 2, 2, 3, 40, 40, 41, 42, 43, 119, 201]


def _log(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        rt = rng.choice(TYPES)
        rows.append(("s", seq, rt, rng.randint(1, 3), 101 if rt >= 40 else None, 0, seq * 10, 1, 16, 0, 1, None,
                     bytearray(b""), {"k": str(seq)} if rt >= 40 else None))
    return rows


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(5, 60))
def test_every_change_is_committed_withheld_or_a_violation(spark, seed, n):
    log = spark.createDataFrame(_log(seed, n), SCHEMA)
    tables = spark.createDataFrame([(101, "t", None)], "table_id int, table_name string, columns array<string>")
    changes = {r.seq for r in C.cdc_changes(log).collect()}
    committed = {r.seq for r in C.cdc_committed(log).collect()}
    withheld = {r.seq for r in C.cdc_uncommitted(log).collect()}
    orphans = {r.seq for r in C.cdc_violations(log, tables).collect() if r.kind == "no_transaction" and r.rec_type != 42}
    orphans &= changes
    assert committed | withheld | orphans == changes
    assert not (committed & withheld) and not (committed & orphans) and not (withheld & orphans)
    # Every committed change's commit is the first terminator after it with its id.
    rows = {r.seq: r for r in log.collect()}
    for r in C.cdc_committed(log).collect():
        later = [s for s in range(r.seq + 1, n + 1) if rows[s].txn_id == r.txn_id and rows[s].rec_type in (2, 3)]
        assert later and later[0] == r.commit_seq and rows[later[0]].rec_type == 2
