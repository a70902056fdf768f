"""Jobs over landed topic records, polled HTTP responses, publish/subscribe and bus traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import envelope as E
from skein.operators import formats as FM
from skein.operators import http as HT
from skein.operators import incidents
from skein.operators import metrics as MT
from skein.operators import orders as O
from skein.operators import routes as R
from skein.plans.common import table, work_dir
from skein.session import ensure_importable
from skein.sources import sinks
from skein.sources.files import read_landed
from skein.streaming.jobs import run_to_files

# Parameters of the registered filter and split jobs over the landed feed.
WHOLE_BODY_PATTERN = r"[^<{]*\border\b.*"  # text bodies that mention an order, not XML or JSON
CONTAINS_TEXT = "SKU-"
PREFIX_TEXT = "<order"
SUFFIX_TEXT = "}"
ORDER_HOLD_TEST = "/order[status='HOLD']"
ORDER_ITEMS_PATH = "/o:order/o:item"
ORDERS_NS = {"o": "urn:example:orders:v2"}
SPLIT_TOKEN = " +"
SPLIT_TAG = "item"
INCIDENT_PATHS = {"road": "/incidents/incident/road", "severity": "/incidents/incident/severity"}

# Decoration resolved once per run: fixed values so that results repeat.
HOST_NAME = "ingest-01"
HOST_IP = "10.0.0.5"
STAMP_MS = 1772323200000
DECORATE_PREFIX = "[#HOSTNAME #TIMESTAMP] "
DECORATE_SUFFIX = "#CRLF"
CSV_ROUTE = R.Route(filter=("contains", ","), split=("token", ","), prefix="[", suffix="]")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "feed_messages")


def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.decoded(_feed(spark, data_dir))


def drop_empty(spark, data_dir):
    """Landed records with a non-empty value, all columns unchanged."""
    return R.drop_empty(_feed(spark, data_dir))


def filter_regex(spark, data_dir):
    """Bodies wholly matching a pattern for plain-text order mentions."""
    return R.filter_regex(_bodies(spark, data_dir), WHOLE_BODY_PATTERN)


def filter_contains(spark, data_dir):
    return R.filter_contains(_bodies(spark, data_dir), CONTAINS_TEXT)


def filter_starts_with(spark, data_dir):
    return R.filter_starts_with(_bodies(spark, data_dir), PREFIX_TEXT)


def filter_ends_with(spark, data_dir):
    return R.filter_ends_with(_bodies(spark, data_dir), SUFFIX_TEXT)


def filter_xpath(spark, data_dir):
    """Well-formed order documents on hold."""
    return R.filter_xpath(_bodies(spark, data_dir), ORDER_HOLD_TEST)


def split_token(spark, data_dir):
    return R.split_token(_bodies(spark, data_dir), SPLIT_TOKEN)


def split_xml_tag(spark, data_dir):
    return R.split_xml_tag(_bodies(spark, data_dir), SPLIT_TAG)


def split_xpath(spark, data_dir):
    """Item elements of namespaced order documents."""
    return R.split_xpath(_bodies(spark, data_dir), ORDER_ITEMS_PATH, ORDERS_NS)


def decorate_text(spark, data_dir):
    return R.decorate(
        _bodies(spark, data_dir), DECORATE_PREFIX, DECORATE_SUFFIX, HOST_NAME, HOST_IP, STAMP_MS
    )


def route(spark, data_dir):
    """Comma lines split into cells, each bracketed."""
    return R.route(_bodies(spark, data_dir), CSV_ROUTE, HOST_NAME, HOST_IP, STAMP_MS).select(
        "msg_id", "offset", "part_no", "body"
    )


def topic_text_decode(spark, data_dir):
    return E.topic_text(_feed(spark, data_dir))


def csv_to_fields(spark, data_dir):
    return FM.csv_to_fields(_bodies(spark, data_dir)).select("msg_id", "offset", "fields")


def csv_to_json(spark, data_dir):
    return FM.csv_to_json(_bodies(spark, data_dir)).select("msg_id", "offset", "json")


def csv_to_xml(spark, data_dir):
    return FM.csv_to_xml(_bodies(spark, data_dir)).select("msg_id", "offset", "xml")


def json_to_xml(spark, data_dir):
    return FM.json_to_xml(_bodies(spark, data_dir)).select("msg_id", "offset", "xml", "error")


def xml_to_json(spark, data_dir):
    """JSON text of the XML bodies, with parse errors kept.

    A body counts as XML when it starts like a document, whatever its content
    type, or when its content type is xml.
    """
    bodies = R.decoded(_feed(spark, data_dir), ("msg_id", "offset", "props"))
    declared = F.coalesce(F.col("props")["content_type"] == "xml", F.lit(False))
    xml = bodies.where(declared | F.col("body").rlike(r"\A\x{FEFF}?\s*<"))
    return FM.xml_to_json(xml).select("msg_id", "offset", "json", "error")


def stage_stats(spark, data_dir):
    """Records and bytes into and out of the JSON-to-XML stage."""
    feed = _feed(spark, data_dir).where(F.col("value").isNotNull())
    out = FM.json_to_xml(feed.withColumn("body", R.text_body()))
    return E.stage_stats(feed, out, "value", "xml")


def feed_format_conversion(spark, data_dir):
    """Each message converted by its content type: XML to JSON, JSON to XML, CSV to JSON.

    Other content types pass with no output and an error naming the type.
    """
    feed = _feed(spark, data_dir).where(F.col("value").isNotNull()).select(
        "msg_id", "offset", F.col("props")["content_type"].alias("content_type"), R.text_body().alias("body")
    )
    xml = FM.xml_to_json(feed.where(F.col("content_type") == "xml")).select(
        "msg_id", "offset", "content_type", F.col("json").alias("output"), "error"
    )
    js = FM.json_to_xml(feed.where(F.col("content_type") == "json")).select(
        "msg_id", "offset", "content_type", F.col("xml").alias("output"), "error"
    )
    csv = FM.csv_to_json(feed.where(F.col("content_type") == "csv")).select(
        "msg_id", "offset", "content_type", F.col("json").alias("output"), F.lit(None).cast("string").alias("error")
    )
    other = feed.where(~F.coalesce(F.col("content_type").isin("xml", "json", "csv"), F.lit(False))).select(
        "msg_id", "offset", "content_type", F.lit(None).cast("string").alias("output"),
        F.concat(F.lit("no conversion for content type "), F.coalesce(F.col("content_type"), F.lit("(none)"))).alias("error"),
    )
    return xml.unionByName(js).unionByName(csv).unionByName(other)


def _lines_and_words(body):
    return F.transform(F.split(body, "\n", -1), lambda line: F.split(F.trim(line), " +", -1))


def named_transform(spark, data_dir):
    """A tokenizing transform over all bodies: records are lines, fields are words, joined by TAB and LF."""
    text = R.decoded(_feed(spark, data_dir), ("msg_id", "offset", "props"))
    return E.apply_named_transform(text, "tokenize", _lines_and_words, "LF", "TAB").select(
        "msg_id", "offset", "output", "props", "error"
    )


def feed_routed_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver non-empty records to their topics as a checkpointed stream, one folder per topic.

    The landed table is read as a file stream and written through the
    exactly-once file sink, so a restart from the checkpoint repeats no
    message.  Returns what was written.
    """
    base = work_dir(spark, "feed_routed_delivery", out_dir)
    ensure_importable(spark)
    stream = read_landed(spark, data_dir, "feed_messages", stream=True)
    run_to_files(E.routed(stream), f"{base}/topics", f"{base}/checkpoint", partition_by=["topic"])
    return sinks.read_routed(spark, f"{base}/topics").select(
        "msg_id", "channel", "partition", "offset", "topic", "value"
    )


def write_routed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routed records written as files partitioned by topic, read back."""
    base = work_dir(spark, "write_routed", out_dir)
    sinks.write_routed(E.routed(_feed(spark, data_dir)), f"{base}/topics")
    return sinks.read_routed(spark, f"{base}/topics").select("topic", "msg_id", "offset", "value")


def _access_docs(spark, data_dir):
    feed = _feed(spark, data_dir).where(F.col("value").isNotNull())
    text = feed.select("msg_id", F.col("value").cast("string").alias("_raw"))
    # Spark reads the first JSON value and ignores what follows; no such rest fits into both an array and an object.
    alone = (F.json_array_length(F.concat(F.lit("["), "_raw", F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"a":'), "_raw", F.lit("}"))
    ).isNotNull()
    return text.withColumn("_valid", F.is_valid_utf8("_raw")).withColumn(
        "_keys", F.when(F.col("_valid") & alone, F.json_object_keys("_raw"))
    )


def access_log_index_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type access-log documents by the index mapping and write bulk index files keyed by msg_id.

    JSON objects with a ``timestamp`` key are documents; other JSON objects
    are skipped, and bodies that are not valid UTF-8 JSON objects are
    reported as failures beside the bulk files.
    """
    base = work_dir(spark, "access_log_index_load", out_dir)
    docs = _access_docs(spark, data_dir)
    typed = FM.conform_documents(
        docs.where(F.array_contains(F.col("_keys"), "timestamp")).withColumnRenamed("_raw", "body"),
        FM.ACCESS_LOG_MAPPING,
    ).select(
        F.col("msg_id").alias("doc_id"),
        F.col("_doc_timestamp").alias("event_time"),
        F.col("_doc_bytes").alias("bytes"),
        F.col("_doc_clientip").alias("clientip"),
        F.col("_doc_verb").alias("verb"),
        F.col("_doc_request").alias("request"),
        F.col("_doc_response").alias("response"),
    )
    failures = docs.where(F.col("_keys").isNull()).select(
        "msg_id", F.when(~F.col("_valid"), "invalid UTF-8").otherwise("not a JSON object").alias("reason")
    )
    sinks.write_search_index(typed, "access-logs", "doc_id", f"{base}/bulk")
    failures.write.parquet(f"{base}/failures")
    return typed


def write_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every event as a JSON document in bulk index files, id = msg_id; returns the bulk lines."""
    base = work_dir(spark, "write_search_index", out_dir)
    feed = _feed(spark, data_dir).where(F.col("value").isNotNull()).select(
        "msg_id", "channel", "offset", "ts", R.text_body().alias("body")
    )
    sinks.write_search_index(feed, "events", "msg_id", f"{base}/bulk")
    return spark.read.text(f"{base}/bulk")


def order_lines_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed lines of the XML and JSON orders of all topics, each message counted once.

    Malformed bodies go to the table ``quarantine`` beside the lines, with the
    reason and the text, for repair.
    """
    base = work_dir(spark, "order_lines_intake", out_dir)
    O.first_bodies(_feed(spark, data_dir)).where("order.reason is not null or order.format is not null").write.parquet(
        f"{base}/messages"
    )
    messages = spark.read.parquet(f"{base}/messages")
    O.malformed(messages).write.parquet(f"{base}/quarantine")
    O.order_lines(messages).write.parquet(f"{base}/lines")
    return spark.read.parquet(f"{base}/lines")


# ------------------------------------------------------------------ HTTP

def _fetches(spark, data_dir):
    return table(spark, data_dir, "http_fetches")


def _ok_fetches(spark, data_dir):
    return _fetches(spark, data_dir).where((F.col("status") == 200) & F.col("body").isNotNull())


def xml_columns(spark, data_dir):
    return FM.xml_columns(_ok_fetches(spark, data_dir), INCIDENT_PATHS).select(
        "url", "fetched_at", "attempt", *INCIDENT_PATHS
    )


def xml_leaves(spark, data_dir):
    return FM.xml_leaves(_ok_fetches(spark, data_dir), ["url", "fetched_at", "attempt"])


def feed_entries(spark, data_dir):
    """Items and entries of RSS and Atom feeds, fetched over HTTP or landed on topics."""
    fetched = _ok_fetches(spark, data_dir).select(F.col("url").alias("origin"), "body")
    landed = _bodies(spark, data_dir).select(F.col("msg_id").alias("origin"), "body")
    return FM.feed_entries(fetched.unionByName(landed), "origin")


def fetch_stats(spark, data_dir):
    return MT.fetch_stats(_fetches(spark, data_dir))


def http_poll_events(spark, data_dir):
    return HT.poll_events(_fetches(spark, data_dir))


def http_fetch_lines(spark, data_dir):
    return HT.fetch_lines(_fetches(spark, data_dir))


# ------------------------------------------------------- publish/subscribe

def pubsub_envelope(spark, data_dir):
    return FM.pubsub_envelope(table(spark, data_dir, "pubsub_messages"))


# ------------------------------------------------------------ message bus

def _bus(spark, data_dir):
    return table(spark, data_dir, "bus_events")


def bus_throughput_report(spark, data_dir):
    return MT.throughput_summary(_bus(spark, data_dir))


def throughput_windows(spark, data_dir):
    return MT.throughput(_bus(spark, data_dir))


def loss_deltas(spark, data_dir):
    return MT.loss_deltas(table(spark, data_dir, "transport_samples"))


def word_counts(spark, data_dir):
    """Words per 5-second window over the whole bus table, in batch."""
    return MT.word_count(_bus(spark, data_dir))


def preview(spark, data_dir):
    """The 100 most frequent words of each 5-second window."""
    return MT.preview(MT.word_count(_bus(spark, data_dir)))


def incident_history(spark, data_dir):
    """Every incident of the polled endpoints with its latest details and whether it is still listed."""
    return incidents.incident_history(_fetches(spark, data_dir))
