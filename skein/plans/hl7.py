"""HL7 v2 jobs over the ``hl7_messages`` and ``mllp_chunks`` tables."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skein.operators import hl7 as H
from skein.operators import hl7_reports as R
from skein.operators import mllp as M
from skein.plans.common import table, work_dir

# Locators of the wide extract: medical record number, family name, message type.
SELECT_LOCATORS = {"mrn": "PID|3^1", "family": "PID|5^1", "type": "MSH|9^1"}

# Segment types removed from, and cut points of, trimmed patient groups.
TRIM_DROP = ("ROL", "NTE")
TRIM_CUT_AT = ("GT1", "IN1")

# Handlers deployed for routing: admissions, orders and results at 2.4 and 2.5.1.
HANDLERS = tuple(
    f"HL7_{t}_{e}_v{v}_parser"
    for t, e in (("ADT", "A01"), ("ADT", "A04"), ("ADT", "A08"), ("ORM", "O01"), ("ORU", "R01"))
    for v in ("24", "251")
)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "hl7_messages")


def hl7_segments(spark, data_dir):
    """Segment table of every message, fields still escaped."""
    return H.hl7_segments(_messages(spark, data_dir))


def hl7_values(spark, data_dir):
    """Leaf table of every message, escapes decoded."""
    return H.hl7_values(_messages(spark, data_dir))


def hl7_headers(spark, data_dir):
    """Header fields of every message."""
    return H.hl7_headers(_messages(spark, data_dir))


def hl7_structure(spark, data_dir):
    """Segment count and segment types of every message."""
    return H.hl7_structure(_messages(spark, data_dir))


def hl7_select(spark, data_dir):
    """Record number, family name and message type of every message."""
    return H.hl7_select(_messages(spark, data_dir), SELECT_LOCATORS)


def hl7_groups(spark, data_dir):
    """Groups starting at PID or MRG."""
    return H.hl7_groups(_messages(spark, data_dir), H.PATIENT_STARTS)


def hl7_patients(spark, data_dir):
    return H.hl7_patients(_messages(spark, data_dir))


def hl7_visits(spark, data_dir):
    return H.hl7_visits(_messages(spark, data_dir))


def hl7_procedures(spark, data_dir):
    return H.hl7_procedures(_messages(spark, data_dir))


def hl7_guarantors(spark, data_dir):
    return H.hl7_guarantors(_messages(spark, data_dir))


def hl7_insurances(spark, data_dir):
    return H.hl7_insurances(_messages(spark, data_dir))


def hl7_orders(spark, data_dir):
    return H.hl7_orders(_messages(spark, data_dir))


def hl7_trim_groups(spark, data_dir):
    """Patient groups without role and note segments, cut before guarantor or insurance."""
    groups = H.hl7_groups(_messages(spark, data_dir), H.PATIENT_STARTS)
    return H.hl7_trim_groups(groups, drop=TRIM_DROP, cut_at=TRIM_CUT_AT)


def hl7_patient_index(spark, data_dir):
    return H.hl7_patient_index(_messages(spark, data_dir))


def hl7_visit_ids(spark, data_dir):
    return H.hl7_visit_ids(_messages(spark, data_dir))


def hl7_to_xml(spark, data_dir):
    return H.hl7_to_xml(_messages(spark, data_dir))


def hl7_assemble(spark, data_dir):
    """Messages rebuilt from their own leaves, escaped for the wire."""
    return H.hl7_assemble(H.hl7_values(_messages(spark, data_dir)))


def hl7_acks(spark, data_dir):
    return H.hl7_acks(_messages(spark, data_dir))


def hl7_feed_to_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every landed message to its destination topic and write one folder per topic.

    Records and bytes in and out of the stage are gathered with ``observe``
    in the same pass as the write and stored beside the output.  Returns the
    written rows.
    """
    base = work_dir(spark, "hl7_feed_to_topics", out_dir)
    msgs = _messages(spark, data_dir)
    obs_in = Observation("hl7_in")
    obs_out = Observation("hl7_out")
    src = msgs.observe(
        obs_in,
        F.count(F.col("body")).alias("records_in"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("bytes_in"),
    )
    routed = H.hl7_route(src, HANDLERS).observe(
        obs_out,
        F.count(F.lit(1)).alias("records_out"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("bytes_out"),
    )
    routed.write.partitionBy("topic").parquet(f"{base}/topics")
    stats = {**obs_in.get, **obs_out.get}
    spark.createDataFrame(
        [(int(stats["records_in"]), int(stats["bytes_in"]), int(stats["records_out"]), int(stats["bytes_out"]))],
        "records_in bigint, bytes_in bigint, records_out bigint, bytes_out bigint",
    ).write.parquet(f"{base}/stage_stats")
    return spark.read.parquet(f"{base}/topics").select(
        "msg_id", "source", "msg_type", "trigger", "version", "handler", "topic", "body"
    )


def mllp_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frame every message for MLLP and write the framed records to files; returns the written rows."""
    base = work_dir(spark, "mllp_export", out_dir)
    framed = M.mllp_export(_messages(spark, data_dir))
    framed.write.parquet(f"{base}/framed")
    M.write_mllp(spark.read.parquet(f"{base}/framed"), f"{base}/mllp")
    return spark.read.parquet(f"{base}/framed")


def mllp_messages(spark, data_dir):
    """Messages framed inside each captured chunk on its own."""
    return H.mllp_messages(table(spark, data_dir, "mllp_chunks"))


def mllp_reassemble(spark, data_dir):
    """Messages whose frames span chunks, rebuilt per connection."""
    return M.mllp_reassemble(table(spark, data_dir, "mllp_chunks"))


def hl7_lab_results(spark, data_dir):
    """Observation results of all messages with their patient and test."""
    return R.lab_results(_messages(spark, data_dir))


def hl7_patient_merges(spark, data_dir, out_dir: str | None = None):
    """The surviving identifier of every merged patient identifier; steps are written under the run folder."""
    base = work_dir(spark, "hl7_patient_merges", out_dir)
    steps = count()

    def written(df: DataFrame) -> DataFrame:
        path = f"{base}/step-{next(steps)}.parquet"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return R.surviving_identifiers(R.latest_merges(_messages(spark, data_dir)), written)


def hl7_patient_master(spark, data_dir, out_dir: str | None = None):
    """Every patient with current details and all identifiers that were merged into theirs."""
    return R.patient_master(_messages(spark, data_dir), hl7_patient_merges(spark, data_dir, out_dir))
