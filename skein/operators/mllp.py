"""MLLP framing: export framed messages and rebuild frames that span chunks.

A frame is the bytes between a start byte 0x0B and the next end byte 0x1C;
a new 0x0B before the end restarts it.  Bytes outside frames and an
unfinished last frame yield nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.ordering import number_within, scan_within
from skein.operators.hl7 import mllp_frame, utf8_from_hex

# Each match ends at one marker byte (0x0B start or 0x1C end), anchored at the
# previous match so that matching stays on byte boundaries of the hex text.
_UP_TO_MARKER = r"\G((?:(?!0B|1C)[0-9A-F]{2})*+)(0B|1C)"
_MARKERS_TYPE = "array<struct<pos:bigint,kind:string>>"


def mllp_export(messages: DataFrame) -> DataFrame:
    """One framed record per message with a non-empty body: 0x0B, UTF-8 body, 0x1C, 0x0D."""
    return messages.where(F.col("body").isNotNull() & (F.length("body") > 0)).select(
        "msg_id", mllp_frame(F.col("body")).alias("framed")
    )


def write_mllp(framed: DataFrame, path: str) -> None:
    """Write framed records back to back as byte files, one file per partition.

    The records are binary, so they go through the text writer as
    ISO-8859-1 text, which maps every byte to one character and back.  The
    closing 0x0D of each record is written as the line separator.
    """
    text = framed.select(F.decode(F.col("framed"), "ISO-8859-1").alias("_t"))
    text.select(F.expr("left(_t, length(_t) - 1)").alias("value")).write.option(
        "lineSep", "\r"
    ).option("encoding", "ISO-8859-1").text(path)


def chunk_markers(chunks: DataFrame) -> DataFrame:
    """Frame marker bytes of each chunk with their byte positions in the chunk."""
    found = F.regexp_extract_all(F.hex("value"), F.lit(_UP_TO_MARKER), F.lit(0))
    positions = F.aggregate(
        found,
        F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast(_MARKERS_TYPE).alias("marks")),
        lambda acc, piece: F.struct(
            (acc["end"] + F.length(piece) / 2).cast("bigint").alias("end"),
            F.array_append(
                acc["marks"],
                F.struct(
                    (acc["end"] + F.length(piece) / 2 - 1).cast("bigint").alias("pos"),
                    F.substring(piece, -2, 2).alias("kind"),
                ),
            ).alias("marks"),
        ),
        lambda acc: acc["marks"],
    )
    return chunks.withColumn("_marks", positions)


def mllp_reassemble(chunks: DataFrame) -> DataFrame:
    """Rebuild the frames of each connection's byte stream from its chunks.

    Chunks join in ``seq`` order per ``conn``; a repeated ``(conn, seq)``
    counts once.  No connection's bytes are gathered in one place: the
    chunk offsets, the frame markers and the frame numbers come from
    range-partitioned scans (:mod:`skein.functions.ordering`), so even a
    connection with most of the traffic is ordered by many tasks, and each
    frame then collects just the slices of the chunks it spans.  Returns
    conn, frame_no (0-based per connection), body (UTF-8, invalid bytes
    replaced) and n_bytes.
    """
    c = chunks.where(F.col("value").isNotNull()).dropDuplicates(["conn", "seq"]).withColumn(
        "_len", F.octet_length("value").cast("bigint")
    )
    meta = scan_within(
        c.select("conn", "seq", "_len", F.lit(1).alias("_one")), ["conn"], ["seq"],
        sums={"_off": "_len", "_idx": "_one"},
    )
    marks = chunk_markers(c.select("conn", "seq", "value")).select(
        "conn", "seq", F.explode("_marks").alias("m")
    )
    marks = marks.join(meta.select("conn", "seq", "_off", "_idx"), ["conn", "seq"]).select(
        "conn", "_idx", (F.col("_off") + F.col("m.pos")).alias("_abs"), F.col("m.kind").alias("_kind")
    )
    marks = scan_within(marks, ["conn"], ["_abs"], prev_cols=["_kind", "_abs", "_idx"], prev_name="_p")
    frames = marks.where((F.col("_kind") == "1C") & (F.col("_p._kind") == "0B")).select(
        "conn", F.col("_p._abs").alias("_start"), F.col("_abs").alias("_end"),
        F.col("_p._idx").alias("_first_idx"), F.col("_idx").alias("_last_idx"),
    )
    frames = number_within(frames, ["conn"], ["_start"], "frame_no").withColumn(
        "frame_no", F.col("frame_no") - 1
    )
    spans = frames.select(
        "conn", "frame_no", "_start", "_end",
        F.explode(F.sequence("_first_idx", "_last_idx")).alias("_idx"),
    )
    pieces = spans.join(
        c.join(meta.select("conn", "seq", "_off", "_idx"), ["conn", "seq"]).select("conn", "_idx", "_off", "_len", "value"),
        ["conn", "_idx"],
    )
    lo = F.greatest(F.col("_start") + 1, F.col("_off"))
    hi = F.least(F.col("_end") - 1, F.col("_off") + F.col("_len") - 1)
    pieces = pieces.select(
        "conn", "frame_no", "_idx",
        F.when(hi >= lo, F.hex(F.substring("value", (lo - F.col("_off") + 1).cast("int"), (hi - lo + 1).cast("int"))))
        .otherwise(F.lit("")).alias("_hex"),
    )
    out = pieces.groupBy("conn", "frame_no").agg(
        F.array_sort(F.collect_list(F.struct("_idx", "_hex"))).alias("_p")
    )
    body_hex = F.array_join(F.transform("_p", lambda p: p["_hex"]), "")
    return out.select(
        "conn", "frame_no", utf8_from_hex(body_hex).alias("body"), (F.length(body_hex) / 2).cast("int").alias("n_bytes")
    )
