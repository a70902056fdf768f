"""Polling with an injected fake endpoint (responses are made up for the test)."""

from __future__ import annotations

import datetime as dt

from skein.sources import http as HTTP
from skein.sources import schedule


def test_poll_renews_token_and_stops(spark):
    calls = {"renew": 0}

    def renew():
        calls["renew"] += 1
        return f"t{calls['renew']}"

    def fetch(url, token):
        if url.endswith("expired") and token == "t1":
            return 401, "<Error>TokenExpired</Error>"
        if url.endswith("down"):
            return None, None
        if url.endswith("always"):
            return 401, "BadToken"
        return 200, f"<ok token='{token}'>\\n</ok>"

    urls = spark.createDataFrame([("http://x/expired",), ("http://x/down",), ("http://x/always",)], "url string")
    rows = sorted((r.url, r.attempt, r.status) for r in HTTP.poll(urls.coalesce(1), fetch, renew).collect())
    assert rows == [("http://x/always", 1, 401), ("http://x/always", 2, 401), ("http://x/always", 3, 401),
                    ("http://x/down", 1, None), ("http://x/expired", 1, 401), ("http://x/expired", 2, 200)]


def _brute_polls(rows, max_attempts=3):
    """The poll rule row by row in plain Python."""
    words = ("tokenexpired", "badtoken", "notoken")

    def token(status, body):
        return status != 200 and status is not None and body is not None and any(w in body.lower() for w in words)

    by_url = {}
    for r in sorted(rows, key=lambda r: (r.url, r.fetched_at, r.attempt, r.status is not None, r.status or 0,
                                         r.body is not None, r.body or "")):
        by_url.setdefault(r.url, []).append(r)
    out = []
    for url, rs in by_url.items():
        polls = []
        for r in rs:
            if r.attempt == 1:
                polls.append([r])
            elif polls:
                polls[-1].append(r)
        for p in polls:
            used = min(len(p), max_attempts)
            for i, r in enumerate(p[:max_attempts]):
                if r.status == 200 or not token(r.status, r.body):
                    used = i + 1
                    break
            last = p[used - 1]
            renewed = any(token(r.status, r.body) for r in p[: used - 1])
            out.append((url, p[0].fetched_at, used, last.status, last.body, renewed))
    return sorted(out, key=repr)


def test_due_times_follow_the_clock(monkeypatch):
    monkeypatch.setattr(schedule.time, "time", lambda: 1000.5)
    live = schedule.DueTimes({"period": "300", "groups": "2"}).streamReader(None)
    begin = live.initialOffset()
    assert list(live.read(live.partitions(begin, live.latestOffset())[0])) == [(0, 900), (1, 900)]
    reached = live.latestOffset()
    assert live.latestOffset() == reached
    monkeypatch.setattr(schedule.time, "time", lambda: 1500.0)
    assert [due for _, due in live.read(live.partitions(reached, live.latestOffset())[0])] == [1200, 1200, 1500, 1500]
