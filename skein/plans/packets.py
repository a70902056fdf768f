"""Packet capture jobs over the ``packet_captures`` and ``nas_allowlist`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skein.operators import packets as P
from skein.plans.common import table, work_dir

REJECT_REASONS = ("link", "ether", "protocol", "port", "code", "nas", "malformed")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pcap_records(table(spark, data_dir, "packet_captures").select("msg_id", "value"))


def pcap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per captured packet with link type, time, lengths and frame bytes."""
    return _records(spark, data_dir).select(
        "msg_id", "rec_no", "link_type", "ts", "cap_len", "orig_len", "frame"
    )


def packet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ethernet, VLAN, IPv4 and UDP header fields of every Ethernet packet."""
    return P.packet_headers(_records(spark, data_dir))


def filter_udp(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPv4 UDP packets to the RADIUS ports."""
    return P.filter_udp(_records(spark, data_dir))


def radius_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """RADIUS code, id, length, authenticator and attributes of every UDP packet."""
    return P.radius_packets(_records(spark, data_dir))


def radius_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per RADIUS attribute with a readable value."""
    return P.radius_attributes(P.radius_packets(_records(spark, data_dir)))


def radius_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every strictly valid RADIUS packet as one CSV line, on any port or code."""
    return P.radius_to_csv(P.radius_packets(_records(spark, data_dir)))


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    allow = table(spark, data_dir, "nas_allowlist").select("nas_ip")
    return P.radius_filter(_records(spark, data_dir), addresses=allow)


def radius_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every packet with its reject reason and, when kept, its one-packet capture."""
    return _filtered(spark, data_dir).select("msg_id", "rec_no", "reject_reason", "value")


def radius_reject_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected packets per reason."""
    return P.reject_stats(_filtered(spark, data_dir))


def radius_nas_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted access and accounting requests per allowed NAS address and code."""
    return P.nas_traffic(_filtered(spark, data_dir))


def radius_capture_filter_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter captures by port, code and NAS allow-list and export kept packets as CSV lines.

    One pass over the captures: reject counts per reason are gathered with
    ``observe`` while the kept, strictly valid packets are written, first as
    a Parquet table of ``(msg_id, rec_no, line)`` and then as plain text
    files of the lines.  The counts are written beside them as a small
    table.  Returns the written export table.
    """
    base = work_dir(spark, "radius_capture_filter_export", out_dir)
    obs = Observation("radius_rejects")
    filtered = _filtered(spark, data_dir).observe(
        obs,
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS],
    )
    lines = filtered.where(F.col("reject_reason").isNull() & P.strictly_valid()).select(
        "msg_id", "rec_no", P.radius_csv_line().alias("line")
    )
    lines.write.mode("errorifexists").parquet(f"{base}/lines.parquet")
    counts = obs.get
    spark.createDataFrame(
        [(r, int(counts.get(r, 0))) for r in REJECT_REASONS if counts.get(r, 0)],
        "reject_reason string, packets bigint",
    ).coalesce(1).write.parquet(f"{base}/reject_stats.parquet")
    written = spark.read.parquet(f"{base}/lines.parquet")
    written.select("line").write.text(f"{base}/lines.txt")
    return written
