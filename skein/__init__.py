"""skein: message-ingest data jobs on Spark.

Turns raw message feeds (topic records, packet captures, HL7 v2 traffic,
database change logs, polled HTTP responses and message-bus events) into
tables, in batch or with Structured Streaming.  Operators are plain
``DataFrame -> DataFrame`` functions in :mod:`skein.operators`; readers and
writers live in :mod:`skein.sources`, streaming jobs in
:mod:`skein.streaming`, and whole jobs over a folder of tables in
:mod:`skein.plans`.
"""

__version__ = "0.1.0"
