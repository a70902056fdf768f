"""The patient table against sightings gathered one by one from the leaf values."""

from __future__ import annotations

import datetime as dt

import pytest

from skein.plans import hl7


def plain_patients(spark, data_dir: str) -> dict:
    received = {r.msg_id: r.received_at for r in spark.read.parquet(f"{data_dir}/hl7_messages.parquet").select("msg_id", "received_at").collect()}
    merges = {r.retired_id: r.survivor_id for r in hl7.hl7_patient_merges(spark, data_dir).collect() if r.survivor_id}
    leaves: dict = {}
    first = hl7.hl7_values(spark, data_dir).where("seg_type = 'PID' and rep_no = 1 and sub_no = 1 and field_no in (3, 5, 7, 8)")
    for r in first.collect():
        leaves.setdefault((received[r.msg_id], r.msg_id, r.seg_no), {})[r.field_no, r.comp_no] = r.value
    patients: dict = {}
    for (at, msg_id, _), values in sorted(leaves.items()):
        if not values.get((3, 1)):
            continue
        patient = patients.setdefault(merges.get(values[3, 1], values[3, 1]), {"first": at, "messages": set()})
        patient["last"] = at
        patient["messages"].add(msg_id)
        try:
            born = dt.datetime.strptime(values.get((7, 1), "")[:8].ljust(8, "x"), "%Y%m%d").date()
        except ValueError:
            born = None
        details = {"family": values.get((5, 1)), "given": values.get((5, 2)), "born": born, "sex": values.get((8, 1))}
        patient.update({k: v for k, v in details.items() if v})
    others = {k: sorted(old for old, new in merges.items() if new == k) for k in patients}
    return {
        k: (p.get("family"), p.get("given"), p.get("born"), p.get("sex"), p["first"], p["last"], len(p["messages"]), others[k])
        for k, p in patients.items()
    }


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = [tuple(r) for r in hl7.hl7_patient_master(spark, data_dir).collect()]
    assert found and len({r[0] for r in found}) == len(found)
    assert {r[0]: r[1:] for r in found} == plain_patients(spark, data_dir)
