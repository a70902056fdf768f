"""New entries of feeds that are polled again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.xmltools import feed_listing


def new_entries(fetches: DataFrame) -> DataFrame:
    """``(url, entry_id, fetched_at, title)`` of every feed entry when it is first seen.

    ``fetches(url, fetched_at, status, body)`` may be a stream.  A poll returns
    the whole current list of a feed, so most entries come again; the query keeps
    the url and id of each delivered entry in its state and passes on only others.
    That state lasts as long as the checkpoint and holds no titles or bodies, yet
    it grows with the number of entries: run long-lived streams with Spark's
    RocksDB state store.  An entry of two urls counts for each of them.  Entries
    without an id are left out, as are responses that aren't RSS or Atom.
    """
    ok = fetches.where((F.col("status") == 200) & F.col("body").contains("<"))
    listed = ok.select("url", "fetched_at", F.explode(feed_listing(F.col("body"))).alias("_entry"))
    return listed.select("url", "_entry.entry_id", "fetched_at", "_entry.title").dropDuplicates(["url", "entry_id"])
