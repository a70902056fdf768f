"""Outages from loss counters in any order of arrival (counters made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from skein.plans import feeds
from skein.streaming import outages

SCHEMA = "receiver string, transport string, ts timestamp, lost bigint"
START = dt.datetime(2026, 3, 1)


def plain_outages(spark, folder) -> list[tuple]:
    """Runs of samples with new losses, one pass per receiver in order of time."""
    out, last = [], {}
    for r in feeds.loss_deltas(spark, folder).orderBy("receiver", "ts").collect():
        if r.delta > 0:
            if last.get(r.receiver):
                out[-1] = (*out[-1][:2], r.ts, out[-1][3] + 1, out[-1][4] + r.delta, False)
            else:
                out.append((r.receiver, r.ts, r.ts, 1, r.delta, False))
        elif last.get(r.receiver):
            out[-1] = (*out[-1][:5], True)
        last[r.receiver] = r.delta > 0
    return out


def test_outages_of():
    at = np.arange(5)
    assert outages.outages_of(at, np.array([2, 3, 3, 1, 4]), False) == {0: (1, 2, 3, True), 4: (4, 1, 3, False)}
    assert outages.outages_of(at, np.array([2, 2, 2, 1, 1]), True) == {}
    assert outages.outages_of(at[:0], at[:0], False) == {}
