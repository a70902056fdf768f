"""HL7 v2 message jobs: segments, leaf values, headers, groups, rebuilds, acks.

Every message is decoded within its own row: the body is split into a
``segs`` array of ``{seg_no, seg_type, fields}`` structs with the
message's own delimiters, and groups (patients, visits, procedures,
guarantors, insurances, orders) are array slices of it.  None of this
shuffles; only the leaf rebuild (:func:`hl7_assemble`) and the
acknowledgement numbering (:func:`hl7_acks`) group rows across the table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions import hl7text as T
from skein.functions.ordering import number_within
from skein.functions.plan import materialize

SEG_TYPE = "array<struct<seg_no:int,seg_type:string,fields:array<string>>>"
GROUP_COLUMNS = ["msg_id", "group_no", "segments"]


# --------------------------------------------------------------- segments

def with_segments(df: DataFrame, body: str = "body", keep: Sequence[str] | None = ("msg_id",)) -> DataFrame:
    """Add ``delims`` and ``segs`` (NULL for bodies that do not start with MSH).

    Only ``keep`` columns and the body are carried (all columns when
    ``keep`` is None), so the scan reads no more than the job needs.
    """
    if keep is not None:
        df = df.select(*keep, body)
    d = T.Delims(F.col(body))
    out = df.withColumn("delims", d.all)
    texts = T.segment_texts(F.col(body))
    segs = F.transform(
        texts,
        lambda s, i: F.struct(
            i.cast("int").alias("seg_no"),
            F.substring(s, 1, 3).alias("seg_type"),
            T.segment_fields(s, F.col("delims")).alias("fields"),
        ),
    )
    return materialize(out.withColumn("segs", F.when(F.col("delims").isNotNull(), segs).cast(SEG_TYPE)))


def hl7_segments(df: DataFrame, types: Iterable[str] | None = None) -> DataFrame:
    """One row per segment: msg_id, seg_no, seg_type, fields (still escaped), delims."""
    s = with_segments(df).select("msg_id", "delims", F.explode("segs").alias("s"))
    s = s.select("msg_id", "s.seg_no", "s.seg_type", "s.fields", "delims")
    if types is not None:
        s = s.where(F.col("seg_type").isin(list(types)))
    return s


def hl7_structure(df: DataFrame) -> DataFrame:
    """Per message with a body: number of segments and their types joined by spaces."""
    texts = T.segment_texts(F.col("body"))
    return df.where(F.col("body").isNotNull()).select(
        "msg_id",
        F.size(texts).cast("int").alias("n_segments"),
        F.array_join(F.transform(texts, lambda s: F.substring(s, 1, 3)), " ").alias("types"),
    )


def hl7_values(df: DataFrame) -> DataFrame:
    """Long table of leaves: one row per subcomponent with escapes decoded.

    Field numbers are standard: MSH-1 is the field separator and MSH-2 the
    encoding characters, both kept literal.  Empty leaves are rows with ''.
    One pass over the segments: for MSH the separator is put in front of
    the fields so that every field's number is its position.
    """
    seg = hl7_segments(df)
    dl = T.delim_columns(F.col("delims"))
    is_msh = F.col("seg_type") == "MSH"
    numbered = F.when(is_msh, F.concat(F.array(dl["field"]), F.col("fields"))).otherwise(F.col("fields"))
    fields = seg.select(
        "msg_id", "seg_no", "seg_type", "delims", F.posexplode(numbered).alias("_fi", "ftext")
    ).withColumn("field_no", (F.col("_fi") + 1).cast("int"))
    literal = is_msh & F.col("field_no").isin(1, 2)
    reps = fields.select(
        "*",
        F.posexplode(
            F.when(literal, F.array(F.col("ftext"))).otherwise(
                T.split_escaped(F.col("ftext"), dl["rep"], F.col("delims"))
            )
        ).alias("_ri", "rtext"),
    )
    comps = reps.select(
        "*",
        F.posexplode(
            F.when(literal, F.array(F.col("rtext"))).otherwise(
                T.split_escaped(F.col("rtext"), dl["comp"], F.col("delims"))
            )
        ).alias("_ci", "ctext"),
    )
    subs = comps.select(
        "*",
        F.posexplode(
            F.when(literal, F.array(F.col("ctext"))).otherwise(
                T.split_escaped(F.col("ctext"), dl["sub"], F.col("delims"))
            )
        ).alias("_si", "stext"),
    )
    return subs.select(
        "msg_id", "seg_no", "seg_type", "field_no",
        (F.col("_ri") + 1).cast("int").alias("rep_no"),
        (F.col("_ci") + 1).cast("int").alias("comp_no"),
        (F.col("_si") + 1).cast("int").alias("sub_no"),
        F.when(literal, F.col("stext")).otherwise(T.unescape(F.col("stext"), F.col("delims"))).alias("value"),
    )


# ---------------------------------------------------------------- headers

HEADER_FIELDS = {
    "sending_app": 3, "sending_facility": 4, "receiving_app": 5, "receiving_facility": 6,
    "msg_time": 7, "msg_type": 9, "control_id": 10, "processing_id": 11, "version": 12,
    "sequence_no": 13, "continuation": 14, "accept_ack": 15, "app_ack": 16, "country": 17,
    "charset": 18, "language": 19,
}


def _first_segment_fields(body: Column, delims: Column) -> Column:
    first = F.get(T.segment_texts(body), 0)
    return T.segment_fields(first, delims)


def msh_field(fields: Column, n: int) -> Column:
    """MSH-n (n >= 2) from the fields array of an MSH segment, NULL when absent or empty."""
    return T.empty_to_null(F.get(fields, n - 2))


def hl7_headers(df: DataFrame) -> DataFrame:
    """The 16 standard header fields of each message starting with MSH, undecoded."""
    d = T.Delims(F.col("body"))
    h = df.where(d.all.isNotNull()).withColumn("delims", d.all)
    h = h.withColumn("_mf", _first_segment_fields(F.col("body"), F.col("delims")))
    cols = []
    for name, n in HEADER_FIELDS.items():
        c = msh_field(F.col("_mf"), n)
        if name == "sequence_no":
            c = c.try_cast("bigint")
        cols.append(c.alias(name))
    comp = T.delim_columns(F.col("delims"))["comp"]
    mtype = F.split(msh_field(F.col("_mf"), 9), F.concat(F.lit("\\Q"), comp, F.lit("\\E")), -1)
    return h.select(
        "msg_id", *cols,
        T.empty_to_null(F.get(mtype, 0)).alias("type"),
        T.empty_to_null(F.get(mtype, 1)).alias("trigger"),
    )


# ---------------------------------------------------------------- locators

_LOCATOR = re.compile(r"^([A-Z0-9]{3})\|(\d+)(?:~(\d+))?(?:\^(\d+)(?:&(\d+))?)?$")


def parse_locator(text: str) -> tuple[str, int, int | None, int | None, int | None]:
    """``SEG|field[~rep][^comp[&sub]]`` as (segment, field, rep, comp, sub)."""
    m = _LOCATOR.match(text.strip())
    if not m:
        raise ValueError(f"bad HL7 locator: {text!r}")
    seg, f, r, c, s = m.groups()
    return seg, int(f), int(r) if r else None, int(c) if c else None, int(s) if s else None


def locate(segs: Column, delims: Column, locator: str) -> Column:
    """Decoded value at ``locator`` in the first segment of its type; NULL when missing."""
    seg_type, f, rep, comp, sub = parse_locator(locator)
    dl = T.delim_columns(delims)
    seg = F.get(F.filter(segs, lambda s: s["seg_type"] == seg_type), 0)
    raw = T.field_at(seg["seg_type"], seg["fields"], delims, f)
    if seg_type == "MSH" and f in (1, 2):
        return raw
    if rep is not None or comp is not None:
        raw = F.get(T.split_escaped(raw, dl["rep"], delims), (rep or 1) - 1)
    if comp is not None:
        raw = F.get(T.split_escaped(raw, dl["comp"], delims), comp - 1)
    if sub is not None:
        raw = F.get(T.split_escaped(raw, dl["sub"], delims), sub - 1)
    return T.unescape(raw, delims)


def hl7_select(df: DataFrame, locators: Mapping[str, str], source: str = "messages") -> DataFrame:
    """Wide table: msg_id and one decoded value per named locator."""
    s = with_segments(df).where(F.col("segs").isNotNull())
    return s.select(
        "msg_id", *[locate(F.col("segs"), F.col("delims"), loc).alias(name) for name, loc in locators.items()]
    )


# ------------------------------------------------------------------ groups
#
# Groups are computed in stages, each its own column, so that the start
# positions of a parent are found once and then only referenced: Spark does
# not share work between repeated expressions inside lambda functions.

def _types_in(types: Sequence[str]) -> Callable[[Column], Column]:
    ts = list(types)
    return lambda s: s["seg_type"].isin(ts)


def _indices(segs: Column, pred: Callable[[Column], Column]) -> Column:
    """Positions (0-based) of the segments that satisfy ``pred``."""
    return F.when(
        F.size(segs) > 0,
        F.filter(F.sequence(F.lit(0), F.size(segs) - 1), lambda i: pred(F.get(segs, i))),
    ).otherwise(F.array().cast("array<int>"))


def before_first(segs: Column, pred: Callable[[Column], Column]) -> Column:
    """The segments before the first one satisfying ``pred`` (all when none does)."""
    first = F.get(_indices(segs, pred), 0)
    return F.slice(segs, 1, F.coalesce(first, F.size(segs)))


def without(segs: Column, types: Sequence[str]) -> Column:
    ts = list(types)
    return F.filter(segs, lambda s: ~s["seg_type"].isin(ts))


def _indexed(parents: Column, pred: Callable[[Column], Column]) -> Column:
    """Each parent with the positions of its start segments."""
    return F.transform(parents, lambda p: F.struct(p.alias("segs"), _indices(p, pred).alias("idx")))


def _split(x: Column) -> Column:
    """Groups of an indexed parent: each start segment up to the next start."""
    return F.transform(
        x["idx"],
        lambda st, k: F.slice(
            x["segs"], st + 1, F.coalesce(F.get(x["idx"], k + 1), F.size(x["segs"])) - st
        ),
    )


def _prefix(x: Column) -> Column:
    """Segments of an indexed parent before its first start."""
    return F.slice(x["segs"], 1, F.coalesce(F.get(x["idx"], 0), F.size(x["segs"])))


def _children(
    indexed: Column, prefix_drop: Sequence[str] = (), cut_types: Sequence[str] = ()
) -> Column:
    """Child groups of every indexed parent: the parent's prefix (minus
    ``prefix_drop``), then each start group cut before the first of ``cut_types``."""

    def of_parent(x: Column) -> Column:
        prefix = _prefix(x)
        if prefix_drop:
            prefix = without(prefix, prefix_drop)
        groups = _split(x)
        if cut_types:
            cut = _types_in(cut_types)
            groups = F.transform(groups, lambda g: before_first(g, cut))
        return F.transform(groups, lambda g: F.concat(prefix, g))

    return F.flatten(F.transform(indexed, of_parent))


def _groups_output(df: DataFrame, groups_col: str) -> DataFrame:
    return df.select("msg_id", F.posexplode(groups_col).alias("group_no", "segments")).select(
        "msg_id", F.col("group_no").cast("int").alias("group_no"), F.col("segments").cast(SEG_TYPE)
    )


def _with_groups(df: DataFrame, start_types: Sequence[str], name: str = "_groups") -> DataFrame:
    s = with_segments(df).where(F.col("segs").isNotNull())
    s = s.withColumn("_top", _indexed(F.array(F.col("segs")), _types_in(start_types)))
    return s.withColumn(name, F.flatten(F.transform("_top", _split)))


def hl7_groups(df: DataFrame, start_types: Sequence[str]) -> DataFrame:
    """Groups starting at each listed segment type; MSH and anything before the first start dropped."""
    return _groups_output(_with_groups(df, start_types), "_groups")


PATIENT_STARTS = ("PID", "MRG")


def _with_parents(df: DataFrame) -> DataFrame:
    """Add ``_patients``, ``_visits`` and ``_parents`` (visits, else patients, else the message without MSH)."""
    s = _with_groups(df, PATIENT_STARTS, "_patients")
    s = s.withColumn("_body", F.array(without(F.col("segs"), ["MSH"])))
    s = s.withColumn(
        "_pv_ix",
        _indexed(
            F.when(F.size("_patients") > 0, F.col("_patients")).otherwise(F.col("_body")),
            _types_in(["PV1"]),
        ),
    )
    s = s.withColumn("_visits", _children(F.col("_pv_ix")))
    return s.withColumn(
        "_parents",
        F.when(F.size("_visits") > 0, F.col("_visits"))
        .when(F.size("_patients") > 0, F.col("_patients"))
        .otherwise(F.col("_body")),
    )


def hl7_patients(df: DataFrame) -> DataFrame:
    """Patient groups, starting at each PID or MRG."""
    return hl7_groups(df, PATIENT_STARTS)


def hl7_visits(df: DataFrame) -> DataFrame:
    """Visit groups at each PV1 within each patient, prefixed with the patient's leading segments."""
    return _groups_output(_with_parents(df), "_visits")


def _child_job(df: DataFrame, start: Sequence[str], prefix_drop=(), cut_types=()) -> DataFrame:
    s = _with_parents(df).withColumn("_ch_ix", _indexed(F.col("_parents"), _types_in(start)))
    s = s.withColumn("_g", _children(F.col("_ch_ix"), prefix_drop, cut_types))
    return _groups_output(s, "_g")


def hl7_procedures(df: DataFrame) -> DataFrame:
    """Procedure groups at each PR1, cut before GT1 or IN1, with the parent prefix."""
    return _child_job(df, ["PR1"], cut_types=["GT1", "IN1"])


def hl7_guarantors(df: DataFrame) -> DataFrame:
    """Guarantor groups at each GT1, cut before IN1; the prefix loses PR1 and ROL."""
    return _child_job(df, ["GT1"], prefix_drop=["PR1", "ROL"], cut_types=["IN1"])


def hl7_insurances(df: DataFrame) -> DataFrame:
    """Insurance groups at each IN1; the prefix loses PR1, ROL and GT1."""
    return _child_job(df, ["IN1"], prefix_drop=["PR1", "ROL", "GT1"])


def hl7_orders(df: DataFrame) -> DataFrame:
    """Order groups at each ORC, or at each OBR when the parent has no ORC, with the parent prefix."""
    s = _with_parents(df).withColumn(
        "_ord",
        F.transform(
            "_parents",
            lambda p: F.struct(
                p.alias("segs"),
                F.when(F.exists(p, lambda x: x["seg_type"] == "ORC"), F.lit("ORC"))
                .otherwise(F.lit("OBR"))
                .alias("start"),
            ),
        ),
    )
    s = s.withColumn(
        "_ch_ix",
        F.transform(
            "_ord",
            lambda o: F.struct(
                o["segs"].alias("segs"),
                _indices(o["segs"], lambda x: x["seg_type"] == o["start"]).alias("idx"),
            ),
        ),
    )
    s = s.withColumn("_g", _children(F.col("_ch_ix")))
    return _groups_output(s, "_g")


def hl7_trim_groups(groups: DataFrame, drop: Sequence[str] = (), cut_at: Sequence[str] = ()) -> DataFrame:
    """Remove ``drop`` types from each group, then keep only what precedes the first ``cut_at`` type."""
    seg = F.col("segments")
    if drop:
        seg = without(seg, drop)
    if cut_at:
        seg = before_first(seg, _types_in(cut_at))
    return groups.select("msg_id", "group_no", seg.cast(SEG_TYPE).alias("segments"))


# ------------------------------------------------------------- identifiers

def _group_field(segments: Column, delims: Column, seg_type: str, n: int) -> Column:
    seg = F.get(F.filter(segments, lambda s: s["seg_type"] == seg_type), 0)
    return T.empty_to_null(T.unescape(F.get(seg["fields"], n - 1), delims))


PATIENT_IDS = {  # output column: (PID field, MRG field)
    "patient_id": (3, 1), "name": (5, 7), "alt_id": (4, 2), "account": (18, 3), "external_id": (2, 4),
}
VISIT_IDS = {"visit_number": (19, 5), "alt_visit_id": (50, 6)}


def hl7_patient_index(df: DataFrame) -> DataFrame:
    """Patient groups with the first present identifiers, PID before MRG, decoded."""
    s = _with_groups(df, PATIENT_STARTS)
    g = s.select("msg_id", "delims", F.posexplode("_groups").alias("group_no", "segments"))
    cols = [
        F.coalesce(
            _group_field(F.col("segments"), F.col("delims"), "PID", p),
            _group_field(F.col("segments"), F.col("delims"), "MRG", m),
        ).alias(name)
        for name, (p, m) in PATIENT_IDS.items()
    ]
    return g.select(
        "msg_id", F.col("group_no").cast("int").alias("group_no"),
        F.get(F.col("segments"), 0)["seg_type"].alias("start_type"), *cols,
    )


def hl7_visit_ids(df: DataFrame) -> DataFrame:
    """Visit number and alternate visit id of every visit group: PV1 first, then MRG."""
    s = _with_parents(df)
    g = s.select("msg_id", "delims", F.posexplode("_visits").alias("group_no", "segments"))
    cols = [
        F.coalesce(
            _group_field(F.col("segments"), F.col("delims"), "PV1", p),
            _group_field(F.col("segments"), F.col("delims"), "MRG", m),
        ).alias(name)
        for name, (p, m) in VISIT_IDS.items()
    ]
    return g.select("msg_id", F.col("group_no").cast("int").alias("group_no"), *cols)


# --------------------------------------------------------------------- XML

def hl7_to_xml(df: DataFrame) -> DataFrame:
    """Each message as XML with one element per position, such as ``<PID.5.1>``."""
    s = with_segments(df).where(F.col("segs").isNotNull())
    delims = F.col("delims")
    dl = T.delim_columns(delims)

    def field_xml(tag: Column, text: Column, literal: Column) -> Column:
        def rep_xml(r: Column) -> Column:
            comps = T.split_escaped(r, dl["comp"], delims)
            inner = F.array_join(
                F.transform(
                    comps,
                    lambda c, j: F.when(
                        c != "",
                        F.concat(
                            F.lit("<"), tag, F.lit("."), (j + 1).cast("string"), F.lit(">"),
                            T.xml_escape(T.unescape(c, delims)),
                            F.lit("</"), tag, F.lit("."), (j + 1).cast("string"), F.lit(">"),
                        ),
                    ).otherwise(F.lit("")),
                ),
                "",
            )
            body = F.when(F.size(comps) > 1, inner).otherwise(T.xml_escape(T.unescape(r, delims)))
            return F.when(
                r != "", F.concat(F.lit("<"), tag, F.lit(">"), body, F.lit("</"), tag, F.lit(">"))
            ).otherwise(F.lit(""))

        reps = F.when(literal, F.array(text)).otherwise(T.split_escaped(text, dl["rep"], delims))
        plain = F.concat(F.lit("<"), tag, F.lit(">"), T.xml_escape(text), F.lit("</"), tag, F.lit(">"))
        return F.when(text == "", F.lit("")).when(literal, plain).otherwise(
            F.array_join(F.transform(reps, rep_xml), "")
        )

    def seg_xml(seg: Column) -> Column:
        t = seg["seg_type"]
        is_msh = t == "MSH"
        base = F.when(is_msh, 2).otherwise(1)
        fields = F.transform(
            seg["fields"],
            lambda f, i: field_xml(
                F.concat(t, F.lit("."), (i + base).cast("string")), f, is_msh & (i == 0)
            ),
        )
        sep = F.when(
            is_msh, F.concat(F.lit("<MSH.1>"), T.xml_escape(dl["field"]), F.lit("</MSH.1>"))
        ).otherwise(F.lit(""))
        return F.concat(
            F.lit("<"), t, F.lit(">"), sep, F.array_join(fields, ""), F.lit("</"), t, F.lit(">")
        )

    xml = F.concat(F.lit("<HL7Message>"), F.array_join(F.transform("segs", seg_xml), ""), F.lit("</HL7Message>"))
    return s.select("msg_id", xml.alias("xml"))


# ---------------------------------------------------------------- assembly

def hl7_assemble(values: DataFrame, escape: bool = True) -> DataFrame:
    """Rebuild message text from a leaf table.

    Leaves are ordered by position within each message; each leaf is
    preceded by the separators that lead from the previous leaf to it (a
    segment break, then as many field, repetition, component and
    subcomponent separators as the position numbers advance), so missing
    positions come out empty and one ordered ``collect_list`` per message
    gives the text.  Everything runs over one shuffle on ``msg_id`` and one
    sort by position: repeated leaves at one position (from repeated
    messages) are dropped by comparing each leaf with the one before it,
    the message's delimiters come from an unbounded frame of the same
    window, and the final aggregation reuses the partitioning.  MSH-1 and
    MSH-2 are written literally and give the message's delimiters.
    """
    order = ["seg_no", "field_no", "rep_no", "comp_no", "sub_no"]
    is_msh = F.col("seg_type") == "MSH"
    # Ties on a position are broken by type and text, so the kept leaf does not depend on arrival order.
    w = Window.partitionBy("msg_id").orderBy(*order, "seg_type", "value")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pos = F.struct(*order)
    d = (
        values.select("msg_id", "seg_type", *order, "value")
        .withColumn(
            "delims",
            F.concat(
                F.max(F.when(is_msh & (F.col("field_no") == 1), F.col("value"))).over(whole),
                F.max(F.when(is_msh & (F.col("field_no") == 2), F.col("value"))).over(whole),
            ),
        )
        .withColumn("_repeat", F.coalesce(F.lag(pos).over(w) == pos, F.lit(False)))
        .where(F.col("delims").isNotNull() & ~(is_msh & (F.col("field_no") == 1)) & ~F.col("_repeat"))
    )
    dl = T.delim_columns(F.col("delims"))
    literal = is_msh & (F.col("field_no") == 2)
    text = F.col("value")
    if escape:
        text = F.when(literal, text).otherwise(T.escape(text, F.col("delims")))
    d = d.withColumn("_prev", F.lag(pos).over(w))
    prev = F.col("_prev")
    new_seg = prev.isNull() | (prev["seg_no"] != F.col("seg_no"))
    f, r, c, sub = (F.col(x) for x in order[1:])

    def rep(sep: Column, n: Column) -> Column:
        return F.repeat(sep, F.greatest(n, F.lit(0)))

    lead_in = F.concat(rep(dl["rep"], r - 1), rep(dl["comp"], c - 1), rep(dl["sub"], sub - 1))
    base = F.when(is_msh, F.lit(1)).otherwise(F.lit(0))
    prefix = (
        F.when(
            new_seg,
            F.concat(F.when(prev.isNotNull(), F.lit(T.CR)).otherwise(F.lit("")), F.col("seg_type"),
                     rep(dl["field"], f - base), lead_in),
        )
        .when(f > prev["field_no"], F.concat(rep(dl["field"], f - prev["field_no"]), lead_in))
        .when(r > prev["rep_no"], F.concat(rep(dl["rep"], r - prev["rep_no"]), rep(dl["comp"], c - 1), rep(dl["sub"], sub - 1)))
        .when(c > prev["comp_no"], F.concat(rep(dl["comp"], c - prev["comp_no"]), rep(dl["sub"], sub - 1)))
        .otherwise(rep(dl["sub"], sub - prev["sub_no"]))
    )
    pieces = d.select("msg_id", *order, F.concat(prefix, F.coalesce(text, F.lit(""))).alias("_piece"))
    msgs = pieces.groupBy("msg_id").agg(
        F.array_sort(F.collect_list(F.struct(*order, "_piece"))).alias("_p")
    )
    return msgs.select("msg_id", F.array_join(F.transform("_p", lambda p: p["_piece"]), "").alias("body"))


# ------------------------------------------------------------------- acks

def hl7_acks(df: DataFrame) -> DataFrame:
    """An AA acknowledgement for every message starting with MSH, numbered from 1 per source.

    Numbering follows ``(received_at, msg_id)`` within each source and is
    computed with :func:`skein.functions.ordering.number_within`, so a busy
    source is spread over many tasks.  A header too short to name its
    separators is acknowledged with the usual ones.
    """
    delims = F.coalesce(T.Delims(F.col("body")).all, F.lit("|^~\\&"))
    m = df.where(F.col("body").startswith("MSH")).withColumn("delims", delims)
    m = m.withColumn("_mf", _first_segment_fields(F.col("body"), F.col("delims")))
    m = number_within(m.select("source", "msg_id", "received_at", "delims", "_mf"), ["source"], ["received_at", "msg_id"], "ack_no")
    dl = T.delim_columns(F.col("delims"))
    fs = dl["field"]

    def f(n: int) -> Column:
        return F.coalesce(F.get(F.col("_mf"), n - 2), F.lit(""))

    mtype = T.split_escaped(f(9), dl["comp"], F.col("delims"))
    trigger = F.coalesce(F.get(mtype, 1), F.lit(""))
    ack = F.concat(
        F.lit("MSH"), fs, f(2), fs, f(5), fs, f(4), fs, f(3), fs, f(6), fs, f(7), fs, fs,
        F.lit("ACK"), dl["comp"], trigger, fs, F.format_string("HL7ACK%05d", F.col("ack_no")), fs,
        f(11), fs, f(12), F.lit(T.CR),
        F.lit("MSA"), fs, F.lit("AA"), fs, f(10), fs, fs, F.lit("0"), F.lit(T.CR),
    )
    return m.select("source", "msg_id", "ack_no", ack.alias("ack"))


# ------------------------------------------------------------------ routing

def handler_name(msg_type: Column, trigger: Column, version: Column) -> Column:
    """``HL7_<type>_<trigger>_v<version without dots>_parser``; NULL if a part is missing."""
    return F.concat(
        F.lit("HL7_"), msg_type, F.lit("_"), trigger, F.lit("_v"), F.replace(version, F.lit("."), F.lit("")),
        F.lit("_parser"),
    )


def hl7_route(df: DataFrame, handlers: Iterable[str]) -> DataFrame:
    """Read each header, pick a handler and set the destination topic.

    ``topic`` is the message type when a handler of that name is listed,
    else ``ERR``.  Null or empty bodies give no row; the body is unchanged.
    """
    names = list(handlers)
    m = df.where(F.col("body").isNotNull() & (F.length("body") > 0))
    d = T.Delims(F.col("body"))
    first = F.get(F.split(F.col("body"), T.CR, -1), 0)
    fields = F.split(F.substring(first, 5, 1 << 30), F.concat(F.lit("\\Q"), d.field, F.lit("\\E")), -1)
    mtype = F.split(F.get(fields, 7), F.concat(F.lit("\\Q"), d.comp, F.lit("\\E")), -1)
    m = m.select(
        "msg_id", "source",
        T.empty_to_null(F.when(d.all.isNotNull(), F.get(mtype, 0))).alias("msg_type"),
        T.empty_to_null(F.when(d.all.isNotNull(), F.get(mtype, 1))).alias("trigger"),
        T.empty_to_null(F.when(d.all.isNotNull(), F.get(fields, 10))).alias("version"),
        "body",
    )
    m = m.withColumn("handler", handler_name(F.col("msg_type"), F.col("trigger"), F.col("version")))
    topic = F.when(F.col("handler").isin(names), F.col("msg_type")).otherwise(F.lit("ERR"))
    return m.select("msg_id", "source", "msg_type", "trigger", "version", "handler", topic.alias("topic"), "body")


# --------------------------------------------------------------------- MLLP

def mllp_frame(body: Column) -> Column:
    """Bytes 0x0B, the UTF-8 body, 0x1C, 0x0D."""
    return F.concat(F.unhex(F.lit("0B")), F.encode(body, "UTF-8"), F.unhex(F.lit("1C0D")))


_FRAME_HEX = r"(0B(?:(?!0B|1C)[0-9A-F]{2})*+)1C|[0-9A-F]{2}"


def frames_in(value: Column) -> Column:
    """Hex of the finished frames in one binary value, without the start byte."""
    found = F.regexp_extract_all(F.hex(value), F.lit(_FRAME_HEX), F.lit(1))
    return F.transform(F.filter(found, lambda h: h != ""), lambda h: F.substring(h, 3, 1 << 30))


def utf8_from_hex(h: Column) -> Column:
    return F.make_valid_utf8(F.unhex(h).cast("string"))


def mllp_messages(chunks: DataFrame) -> DataFrame:
    """Messages framed inside each chunk on its own (0x0B ... 0x1C); partial frames give nothing."""
    return chunks.select(
        "conn", "seq", F.posexplode(frames_in(F.col("value"))).alias("frame_no", "_h")
    ).select("conn", "seq", F.col("frame_no").cast("int").alias("frame_no"), utf8_from_hex(F.col("_h")).alias("body"))
