"""Tables for analysts from HL7 v2 messages: observation results and merged patient identifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions import hl7text as T
from skein.functions.sizing import bounded_broadcast
from skein.operators.hl7 import with_segments


def _field(n: int) -> Column:
    """Field ``n`` of a segment other than MSH, still escaped."""
    return F.get(F.col("fields"), n - 1)


def _decoded(text: Column) -> Column:
    return T.empty_to_null(T.unescape(text, F.col("delims")))


def _component(field: Column, n: int) -> Column:
    """Component ``n`` of a field's first repetition, decoded; NULL when absent or empty."""
    dl = T.delim_columns(F.col("delims"))
    first = F.get(T.split_escaped(field, dl["rep"], F.col("delims")), 0)
    return _decoded(F.get(T.split_escaped(first, dl["comp"], F.col("delims")), n - 1))


def _exploded(df: DataFrame, types: tuple[str, ...]) -> DataFrame:
    return (
        with_segments(df, keep=("msg_id", "received_at"))
        .select("msg_id", "received_at", "delims", F.inline("segs")).where(F.col("seg_type").isin(*types))
    )


def _once(rows: DataFrame) -> DataFrame:
    """One row per segment whatever the number of copies, with each message in one partition for what follows."""
    return rows.repartition("msg_id").dropDuplicates(["msg_id", "seg_no"])


def _before() -> Window:
    return Window.partitionBy("msg_id").orderBy("seg_no")


def lab_results(messages: DataFrame) -> DataFrame:
    """One row per OBX segment with the patient and the test that it belongs to.

    The patient is that of the nearest PID or MRG before the result, the test
    that of the nearest OBR between the two.  Copies of a message count once.
    ``value_num`` is set for values of type NM that are decimal numbers.
    """
    kind = F.col("seg_type")
    is_result = kind == "OBX"
    patient = F.when(kind == "PID", _field(3)).when(kind == "MRG", _field(1))
    rows = _once(
        _exploded(messages, ("PID", "MRG", "OBR", "OBX")).select(
            "msg_id", "seg_no", "seg_type", "received_at",
            F.when(kind.isin("PID", "MRG"), F.struct("seg_no", _component(patient, 1).alias("id"))).alias("patient"),
            F.when(kind == "OBR", F.struct("seg_no", _component(_field(4), 1).alias("code"))).alias("test"),
            F.when(is_result, _component(_field(3), 1)).alias("result_code"),
            F.when(is_result, _component(_field(3), 2)).alias("result_name"),
            F.when(is_result, _decoded(_field(2))).alias("value_type"),
            F.when(is_result, _decoded(_field(5))).alias("value"),
            F.when(is_result, _decoded(_field(6))).alias("unit"),
        )
    )
    placed = rows.withColumns({c: F.last(c, ignorenulls=True).over(_before()) for c in ("patient", "test")})
    same_patient = F.col("patient").isNull() | (F.col("test.seg_no") > F.col("patient.seg_no"))
    number = (F.col("value_type") == "NM") & F.col("value").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    return placed.where("seg_type = 'OBX'").select(
        "msg_id", "seg_no", "received_at", F.col("patient.id").alias("patient_id"),
        F.when(same_patient, F.col("test.code")).alias("test_code"),
        "result_code", "result_name", "value_type", "value", "unit",
        F.when(number, F.col("value").try_cast("double")).alias("value_num"),
    )


def latest_merges(messages: DataFrame) -> DataFrame:
    """``(retired_id, merged_at, into_id)``: the last merge of every identifier that an A40 message retires.

    Merges without one of the identifiers, or of one into itself, are ignored.
    """
    trigger = F.get(F.col("segs"), 0)["fields"]
    merging = with_segments(messages.where(F.col("body").contains("A40")), keep=("msg_id", "received_at"))
    dl = T.delim_columns(F.col("delims"))
    event = _decoded(F.get(T.split_escaped(F.get(trigger, 7), dl["comp"], F.col("delims")), 1))
    kind = F.col("seg_type")
    rows = _once(
        merging.where(event == "A40").select("msg_id", "received_at", "delims", F.inline("segs"))
        .where(kind.isin("PID", "MRG")).select(
            "msg_id", "seg_no", "received_at",
            F.when(kind == "PID", F.struct(_component(_field(3), 1).alias("id"))).alias("patient"),
            F.when(kind == "MRG", _component(_field(1), 1)).alias("retired_id"),
        )
    )
    return (
        rows.withColumn("patient", F.last("patient", ignorenulls=True).over(_before()))
        .where("retired_id != patient.id").groupBy("retired_id")
        .agg(F.max(F.struct("received_at", "msg_id", "seg_no", "patient.id")).alias("m"))
        .select("retired_id", F.col("m.received_at").alias("merged_at"), F.col("m.id").alias("into_id"))
    )


def surviving_identifiers(merges: DataFrame, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Follow :func:`latest_merges` to the identifier that is left, with the number of merges followed.

    Each step doubles the distance that every identifier has been followed, so
    a chain of a million merges takes twenty steps.  ``written`` stores the
    table of a step and reads it back.  Identifiers on the way into a cycle
    have NULL for both results.
    """
    paths = written(merges.select("retired_id", "merged_at", F.col("into_id").alias("survivor_id"), F.lit(1).cast("long").alias("merges")))
    count, reach = paths.count(), 1
    while True:
        ahead = paths.select(
            F.col("retired_id").alias("survivor_id"), F.col("survivor_id").alias("next_id"), F.col("merges").alias("more")
        )
        joined = paths.join(ahead, "survivor_id", "left")
        ended = F.col("next_id").isNull()
        if reach > count or joined.where(~ended).isEmpty():
            return joined.select(
                "retired_id", "merged_at", F.when(ended, F.col("survivor_id")).alias("survivor_id"),
                F.when(ended, F.col("merges")).cast("int").alias("merges"),
            )
        paths = written(joined.select(
            "retired_id", "merged_at", F.coalesce("next_id", "survivor_id").alias("survivor_id"),
            (F.col("merges") + F.coalesce("more", F.lit(0))).alias("merges"),
        ))
        reach *= 2


def patient_master(messages: DataFrame, survivors: DataFrame) -> DataFrame:
    """One row per patient that is left after all merges, with the latest details and all identifiers merged into it.

    ``survivors`` comes from :func:`surviving_identifiers`.  Every PID segment with
    an identifier is a sighting of its patient; each detail comes from the latest
    one that has it.  Tasks reduce their own sightings first, so a patient seen very often is
    no burden on one of them.
    """
    born = F.substring(_decoded(_field(7)), 1, 8)
    seen = _once(
        _exploded(messages, ("PID",)).select(
            "msg_id", "seg_no", "received_at", _component(_field(3), 1).alias("id"),
            _component(_field(5), 1).alias("family_name"), _component(_field(5), 2).alias("given_name"),
            F.when(born.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(born, F.lit("yyyyMMdd"))).cast("date").alias("birth_date"),
            _decoded(_field(8)).alias("sex"),
        )
    ).where(F.col("id").isNotNull())
    merged = survivors.where(F.col("survivor_id").isNotNull()).select("retired_id", "survivor_id")
    placed = seen.join(bounded_broadcast(merged), F.col("id") == F.col("retired_id"), "left").withColumn(
        "patient_id", F.coalesce("survivor_id", "id")
    )

    def latest(name: str) -> Column:
        when = F.struct("received_at", "msg_id", "seg_no")
        return F.max_by(name, F.when(F.col(name).isNotNull(), when)).alias(name)

    patients = placed.groupBy("patient_id").agg(
        *[latest(name) for name in ("family_name", "given_name", "birth_date", "sex")],
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"), F.countDistinct("msg_id").alias("messages"),
    )
    others = merged.groupBy(F.col("survivor_id").alias("patient_id")).agg(F.array_sort(F.collect_list("retired_id")).alias("other_ids"))
    return patients.join(others, "patient_id", "left").withColumn(
        "other_ids", F.coalesce("other_ids", F.array().cast("array<string>"))
    )
