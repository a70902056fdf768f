"""Polling HTTP endpoints from a table of URLs, with token renewal and bounded retries.

The network client is injected: ``fetch(url, token) -> (status, body)``
(``status`` None when the connection failed) and ``renew() -> token``.
Requests run inside tasks.  :func:`poll` asks every URL once and emits every
attempt with its status, so failures are rows, not lost events.
:func:`keep_polling` does it again and again on a schedule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from skein.operators.metrics import TOKEN_ERRORS

ATTEMPT_SCHEMA = StructType([
    StructField("url", StringType()), StructField("attempt", IntegerType()),
    StructField("fetched_at", TimestampType()), StructField("status", IntegerType()),
    StructField("body", StringType()),
])


def _token_error(status, body) -> bool:
    return status is not None and status != 200 and body is not None and any(t in body.lower() for t in TOKEN_ERRORS)


def poll(
    urls: DataFrame,
    fetch: Callable[[str, str | None], tuple[int | None, str | None]],
    renew: Callable[[], str | None] = lambda: None,
    max_attempts: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """One row per attempt of one poll of every URL in ``urls`` (column ``url``).

    A poll retries only after a token error, with a renewed token, up to
    ``max_attempts`` attempts; bodies are kept intact.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = renew()
        for b in batches:
            out = []
            for url in b["url"]:
                for attempt in range(1, max_attempts + 1):
                    status, body = fetch(url, token)
                    out.append((url, attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body))
                    if not _token_error(status, body):
                        break
                    token = renew()
            yield pd.DataFrame(out, columns=ATTEMPT_SCHEMA.fieldNames())

    src = urls.select("url")
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(run, ATTEMPT_SCHEMA)


POLL_SCHEMA = StructType([
    StructField("url", StringType()), StructField("due_at", TimestampType()), StructField("attempts", IntegerType()),
    StructField("status", IntegerType()), StructField("body", StringType()), StructField("tokens", LongType()),
])
_TOKEN_STATE = StructType([StructField("token", StringType()), StructField("tokens", LongType())])


def keep_polling(
    polls: DataFrame,
    request: Callable[[dict, int, str | None], tuple[int | None, str | None]],
    renew: Callable[[str], str | None] = lambda url: None,
    max_attempts: int = 3,
) -> DataFrame:
    """One row for each poll of the stream ``polls(url, due_at, ...)``, with its last answer.

    ``request(poll, attempt, token)`` asks an endpoint once and returns status
    and body, both None when the connection failed; ``poll`` holds all columns of
    the row.  When the endpoint rejects the token, ``renew(url)`` fetches another
    one, and the endpoint is asked again, ``max_attempts`` times at most.  Any
    other answer ends the poll.  The token of an url stays in the query's state
    from poll to poll and over restarts, as does ``tokens``, the number fetched so
    far.  An url is polled in the order of ``due_at``; urls are polled side by side.  A batch that
    fails halfway is asked for again, but gives its rows once.

    Plan the polls with :func:`skein.sources.schedule.due`.
    """

    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (url,) = key
        token, tokens = state.get if state.exists else (None, 0)
        out = []
        waiting = [poll for batch in batches for poll in batch.to_dict("records")]
        for poll in sorted(waiting, key=lambda poll: poll["due_at"]):
            for attempt in range(1, max_attempts + 1):
                status, body = request(poll, attempt, token)
                if not _token_error(status, body):
                    break
                token, tokens = renew(url), tokens + 1
            out.append((url, poll["due_at"], attempt, status, body, tokens))
        state.update((token, tokens))
        yield pd.DataFrame(out, columns=POLL_SCHEMA.names).astype({"status": "Int32"})

    return polls.groupBy("url").applyInPandasWithState(run, POLL_SCHEMA, _TOKEN_STATE, "append", GroupStateTimeout.NoTimeout)


def fetch_lines_of(attempts: DataFrame) -> DataFrame:
    """Successful attempts as line events (see :func:`skein.operators.http.fetch_lines`)."""
    from skein.operators.http import fetch_lines

    return fetch_lines(attempts.where(F.col("status").isNotNull()))
