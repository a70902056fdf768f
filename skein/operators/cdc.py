"""Change-data-capture jobs over a change log table.

The log holds one row per record of several capture sources, with ``seq``
giving log order within a source.  Transaction ids are reused once a
transaction ends, so a change cannot be matched to its commit by id alone:
the matching is positional.  For every record we look, within the same
``(source, txn_id)``, at

* the latest earlier control record (BEGIN, COMMIT or ROLLBACK), which tells
  whether the transaction is open at that point, and
* the next later terminator (COMMIT or ROLLBACK), which tells how it ends.

Both come from running ``last(..., ignorenulls)`` frames over one window
partitioning on ``(source, txn_id, seq chunk)``, so the classification
costs a single shuffle of the log and a hot id is split by log position; a
small table of per-chunk first and last control records carries the frames
across chunks (:func:`skein.functions.ordering.fill_within`).
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, LongType, StructField, StructType

from skein.functions.binary import be_int, be_uint
from skein.functions.cutting import cut
from skein.functions.ordering import fill_within
from skein.functions.sizing import bounded_broadcast, is_small

# Record types of the change log.
BEGIN, COMMIT, ROLLBACK = 1, 2, 3
INSERT, DELETE, UPDBEF, UPDAFT = 40, 41, 42, 43
TRUNCATE = 119
SCHEMA, TIMEOUT, ERROR = 200, 201, 202

CONTROL_TYPES = (BEGIN, COMMIT, ROLLBACK)
ROW_TYPES = (INSERT, DELETE, UPDBEF, UPDAFT)
CHANGE_TYPES = (INSERT, DELETE, UPDAFT, TRUNCATE)  # the changes that are delivered
OP_NAMES = {INSERT: "INSERT", DELETE: "DELETE", UPDAFT: "UPDAFT", TRUNCATE: "TRUNCATE"}
KNOWN_TYPES = (BEGIN, COMMIT, ROLLBACK, INSERT, DELETE, UPDBEF, UPDAFT, TRUNCATE, SCHEMA)

# Column types of schema records, matched by prefix (longest first), and
# their widths in bytes; NULL width means variable or set by configuration.
TYPE_NAMES = (
    "SMALLINT", "INTEGER", "SERIAL", "BIGINT", "INT8", "SMALLFLOAT", "REAL", "FLOAT", "DOUBLE",
    "NUMERIC", "DECIMAL", "MONEY", "CHAR", "VARCHAR", "DATE", "DATETIME", "INTERVAL", "BYTE", "TEXT",
)
TYPE_WIDTHS = {
    "SMALLINT": 2, "INTEGER": 4, "SERIAL": 4, "BIGINT": 10, "INT8": 10, "SMALLFLOAT": 2,
    "REAL": 4, "FLOAT": 4, "DOUBLE": 8, "NUMERIC": 4, "DATE": 4,
}


def op_name(rec_type: Column | str = "rec_type") -> Column:
    """Operation name of a delivered change type, else NULL."""
    rt = F.col(rec_type) if isinstance(rec_type, str) else rec_type
    expr = None
    for code, name in OP_NAMES.items():
        expr = (F.when(rt == code, name) if expr is None else expr.when(rt == code, name))
    return expr


def cdc_changes(log: DataFrame) -> DataFrame:
    """Row changes and truncates with their operation name; before-images and others dropped."""
    return log.where(F.col("rec_type").isin(*CHANGE_TYPES)).select(
        "source", "seq", "txn_id", "table_id", op_name().alias("op"), "row"
    )


def transaction_context(log: DataFrame, chunk_span: int = 1 << 16) -> DataFrame:
    """Control and change records with their positional transaction context.

    Adds ``prev_ctl`` (type of the latest earlier control record with the
    same id in the same source), ``term_type``, ``term_seq`` and
    ``term_epoch_s`` (the next later COMMIT or ROLLBACK with that id), and
    ``is_open`` (the transaction is open at this record: ``prev_ctl`` is
    BEGIN).  Schema, timeout, error and unknown records are left out before
    the shuffle.  Rows are windowed per id and per ``chunk_span`` log
    positions, so an id reused all through the log, or one very long
    transaction, is spread over many tasks.
    """
    rel = log.where(F.col("rec_type").isin(*CONTROL_TYPES, *ROW_TYPES, TRUNCATE))
    is_term = F.col("rec_type").isin(COMMIT, ROLLBACK)
    ctx = fill_within(
        rel,
        ["source", "txn_id"],
        "seq",
        last_before={"prev_ctl": F.when(F.col("rec_type").isin(*CONTROL_TYPES), F.col("rec_type"))},
        first_after={"_term": F.when(is_term, F.struct("rec_type", "seq", "epoch_s"))},
        chunk=F.floor(F.col("seq") / chunk_span),
    )
    return ctx.select(
        *[c for c in rel.columns],
        "prev_ctl",
        F.col("_term.rec_type").alias("term_type"),
        F.col("_term.seq").alias("term_seq"),
        F.col("_term.epoch_s").alias("term_epoch_s"),
        F.coalesce(F.col("prev_ctl") == BEGIN, F.lit(False)).alias("is_open"),
    )


def cdc_committed(
    log: DataFrame, context: DataFrame | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Changes of committed transactions, stamped with the commit's seq and time.

    A change is committed when its transaction is open at the change and the
    next terminator with its id is a COMMIT.  A duplicate BEGIN does not
    reopen or split a transaction.  Rows are not sorted; deliver them in
    ``(source, commit_seq, seq)`` order where order matters.  ``extra``
    names further log columns to carry along.
    """
    ctx = context if context is not None else transaction_context(log)
    return ctx.where(
        F.col("rec_type").isin(*CHANGE_TYPES) & F.col("is_open") & (F.col("term_type") == COMMIT)
    ).select(
        "source",
        "seq",
        F.col("term_seq").alias("commit_seq"),
        F.col("term_epoch_s").alias("commit_epoch_s"),
        "txn_id",
        "table_id",
        op_name().alias("op"),
        "row",
        *extra,
    )


def cdc_uncommitted(log: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Changes withheld from delivery: rolled back, or still open at the end of the log."""
    ctx = context if context is not None else transaction_context(log)
    withheld = ctx.where(
        F.col("rec_type").isin(*CHANGE_TYPES)
        & F.col("is_open")
        & (F.col("term_type").isNull() | (F.col("term_type") == ROLLBACK))
    )
    return withheld.select(
        "source",
        "seq",
        "txn_id",
        "table_id",
        op_name().alias("op"),
        F.when(F.col("term_type") == ROLLBACK, "rolled_back").otherwise("open").alias("state"),
        F.col("term_seq").alias("end_seq"),
    )


def _captured_ids(tables: DataFrame) -> DataFrame:
    return tables.select(F.col("table_id").alias("_cap_id")).where(F.col("_cap_id").isNotNull()).distinct()


def cdc_violations(
    log: DataFrame, tables: DataFrame, context: DataFrame | None = None
) -> DataFrame:
    """Protocol violations as rows: duplicate BEGIN, no open transaction, unknown table.

    A record can violate twice (no transaction and unknown table) and then
    gives two rows.  The log is never cut short by a violation.
    """
    ctx = context if context is not None else transaction_context(log)
    rt = F.col("rec_type")
    dup = ctx.where((rt == BEGIN) & F.col("is_open")).select(
        "source", "seq", "rec_type", "txn_id", F.lit("duplicate_begin").alias("kind")
    )
    orphan = ctx.where(
        (rt.isin(COMMIT, ROLLBACK, *ROW_TYPES, TRUNCATE)) & ~F.col("is_open")
    ).select("source", "seq", "rec_type", "txn_id", F.lit("no_transaction").alias("kind"))
    ids = bounded_broadcast(_captured_ids(tables))
    unknown = (
        log.where(rt.isin(*ROW_TYPES, TRUNCATE))
        .join(ids, F.col("table_id") == F.col("_cap_id"), "left_anti")
        .select("source", "seq", "rec_type", "txn_id", F.lit("unknown_table").alias("kind"))
    )
    return dup.unionByName(orphan).unionByName(unknown)


def cdc_transactions(log: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """One row per transaction: user, start, end, outcome and number of changes.

    A transaction starts at a BEGIN whose id is not already open and ends at
    the next COMMIT or ROLLBACK with its id.  Changes are counted to the
    transaction that is open at them.  The opening BEGIN and the changes of
    one transaction share their next terminator (NULL only for the last,
    still open, transaction of an id), so ``(source, txn_id, term_seq)``
    names the transaction and one aggregation with map-side partial
    counts summarises it, however long it is.
    """
    ctx = context if context is not None else transaction_context(log)
    opening = (F.col("rec_type") == BEGIN) & ~F.col("is_open")
    tagged = ctx.where(opening | (F.col("rec_type").isin(*ROW_TYPES, TRUNCATE) & F.col("is_open")))
    is_begin = F.col("rec_type") == BEGIN
    return tagged.groupBy("source", "txn_id", "term_seq").agg(
        F.max(F.when(is_begin, F.col("seq"))).alias("begin_seq"),
        F.max(F.when(is_begin, F.col("user_id"))).alias("user_id"),
        F.max(F.when(is_begin, F.col("epoch_s"))).alias("start_epoch_s"),
        F.max(F.when(is_begin, F.col("term_seq"))).alias("end_seq"),
        F.max(F.when(is_begin & (F.col("term_type") == COMMIT), F.col("term_epoch_s"))).alias(
            "end_epoch_s"
        ),
        F.max(
            F.when(
                is_begin,
                F.when(F.col("term_type") == COMMIT, "committed")
                .when(F.col("term_type") == ROLLBACK, "rolled_back")
                .otherwise("open"),
            )
        ).alias("outcome"),
        F.count_if(~is_begin).alias("changes"),
    ).select(
        "source", "txn_id", "begin_seq", "user_id", "start_epoch_s", "end_seq", "end_epoch_s",
        "outcome", "changes",
    )


def captured_log(log: DataFrame, tables: DataFrame) -> DataFrame:
    """The log restricted to control records and changes of captured tables.

    ``tables`` has ``table_id``, ``table_name`` and ``columns`` (NULL keeps
    every column).  Adds ``table_name`` (NULL for control records) and keeps
    only the listed keys of ``row``; every other log column is kept.
    Changes of other tables, schema, timeout, error and unknown records are
    dropped.  The table list is broadcast once its size is checked.
    """
    cap = bounded_broadcast(
        tables.select(
            F.col("table_id").alias("_cap_id"),
            F.col("table_name").alias("_cap_name"),
            F.col("columns").alias("_cap_cols"),
        ).dropDuplicates(["_cap_id"])
    )
    rt = F.col("rec_type")
    keep = rt.isin(*CONTROL_TYPES) | (rt.isin(*ROW_TYPES, TRUNCATE) & F.col("_cap_id").isNotNull())
    joined = log.where(rt.isin(*CONTROL_TYPES, *ROW_TYPES, TRUNCATE)).join(
        cap, (F.col("table_id") == F.col("_cap_id")) & rt.isin(*ROW_TYPES, TRUNCATE), "left"
    ).where(keep)
    kept_row = F.when(F.col("_cap_cols").isNull(), F.col("row")).otherwise(
        F.map_filter("row", lambda k, v: F.array_contains(F.col("_cap_cols"), k))
    )
    return joined.select(
        *[F.col(c) for c in log.columns if c != "row"],
        F.col("_cap_name").alias("table_name"),
        kept_row.alias("row"),
    )


def cdc_capture(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Control records and changes of captured tables, named by table id."""
    return captured_log(log, tables).select(
        "source", "seq", "rec_type", "txn_id", "table_id", "table_name", "row"
    )


def label_codes(
    df: DataFrame,
    dictionary: DataFrame,
    code_col: str,
    kind: str,
    prefix: str,
) -> DataFrame:
    """Add ``<prefix>_name`` and ``<prefix>_description`` for codes of one dictionary kind.

    Repeated dictionary entries are collapsed first so that the row count is
    kept.  A missing error code reads ``Unknown Error Code``; other missing
    codes stay NULL.
    """
    d = (
        dictionary.where(F.col("kind") == kind)
        .dropDuplicates(["code"])
        .select(
            F.col("code").alias("_lc_code"),
            F.col("name").alias(f"{prefix}_name"),
            F.col("description").alias(f"{prefix}_description"),
        )
    )
    out = df.join(bounded_broadcast(d), F.col(code_col) == F.col("_lc_code"), "left").drop("_lc_code")
    if kind == "error":
        for c in (f"{prefix}_name", f"{prefix}_description"):
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit("Unknown Error Code")))
    return out


def cdc_label_codes(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every log row with the name and description of its record type."""
    return label_codes(
        log.select("source", "seq", "rec_type"), dictionary, "rec_type", "rec_type", "rec"
    ).select("source", "seq", "rec_type", "rec_name", "rec_description")


def type_name(type_text: Column) -> Column:
    """Canonical column type of a schema type text, matched by prefix (longest first)."""
    upper = F.upper(F.trim(type_text))
    expr = None
    for name in sorted(TYPE_NAMES, key=len, reverse=True):
        cond = upper.startswith(name)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("UNKNOWN")


def cdc_schemas(log: DataFrame) -> DataFrame:
    """Schema records as one row per column: position, name, type and width.

    The schema text is cut on commas outside parentheses, so that
    ``decimal(12,2)`` stays whole.  Keeps ``seq`` so that changes can find
    the schema that was current at them.
    """
    s = log.where(F.col("rec_type") == SCHEMA).select(
        "source", "seq", "table_id",
        F.posexplode(
            F.split(F.make_valid_utf8(F.col("payload").cast("string")), r",(?![^()]*\))")
        ).alias("position", "_piece"),
    )
    s = s.withColumn("_piece", F.trim(F.regexp_replace("_piece", r"^\s+|\s+$", "")))
    s = s.withColumn("name", F.regexp_extract("_piece", r"^(\S+)", 1)).withColumn(
        "type_text", F.trim(F.regexp_extract("_piece", r"^\S+\s*(.*)$", 1))
    )
    tn = type_name(F.col("type_text"))
    width = None
    for name, w in TYPE_WIDTHS.items():
        width = F.when(tn == name, F.lit(w)) if width is None else width.when(tn == name, F.lit(w))
    char_n = F.regexp_extract("type_text", r"\(\s*(\d+)\s*\)", 1)
    width = width.when(
        tn == "CHAR", F.when(char_n == "", F.lit(1)).otherwise(char_n.cast("int"))
    )
    return s.select(
        "source",
        "table_id",
        "seq",
        F.col("position").cast("int").alias("position"),
        "name",
        tn.alias("type_name"),
        "type_text",
        width.cast("int").alias("width"),
        (tn != "VARCHAR").alias("fixed"),
    )


def with_schema(changes: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``schema`` to each change: the columns of its table as of that place in its source's log.

    ``schemas`` comes from :func:`cdc_schemas`.  All versions of a table's schema
    form one array, latest first, in which a change finds the first one before it.
    These arrays are broadcast once their size is checked, so changes stay where
    they are.  ``schema`` is NULL for changes before the first version.
    """
    columns = F.array_sort(F.collect_list(F.struct("position", "name", "type_name", "type_text")))
    versions = schemas.groupBy("source", "table_id", "seq").agg(columns.alias("columns")).groupBy("source", "table_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "columns")), asc=False).alias("_versions")
    )
    if is_small(schemas):
        versions = F.broadcast(versions)
    earlier = F.filter("_versions", lambda v: v["seq"] < F.col("seq"))
    return changes.join(versions, ["source", "table_id"], "left").withColumn("schema", F.get(earlier, 0)["columns"]).drop(
        "_versions"
    )


def render_value(type_name_col: Column, type_text: Column, value: Column) -> Column:
    """Text of one column value in an exported change line.

    Integers plain, floats with six decimals, decimals as plain digits at the
    declared scale, text quoted with ``'`` doubled, NULL as empty; byte,
    text-blob and unknown types are left empty.
    """
    scale_text = F.regexp_extract(type_text, r",\s*(\d+)\s*\)", 1)
    scale = F.when(scale_text == "", F.lit(0)).otherwise(scale_text.cast("int"))
    dec = value.try_cast("decimal(38,12)")
    # Round half away from zero at the declared scale, then cut the digits.
    half = F.concat(F.lit("0."), F.repeat(F.lit("0"), scale), F.lit("5")).cast("decimal(38,12)")
    rounded = (dec + F.when(dec < 0, -half).otherwise(half)).cast("string")
    int_part = F.split(rounded, r"\.").getItem(0)
    frac = F.substring(F.concat(F.coalesce(F.get(F.split(rounded, r"\."), 1), F.lit("")), F.repeat(F.lit("0"), scale)), 1, scale)
    fixed_point = F.when(scale == 0, int_part).otherwise(F.concat(int_part, F.lit("."), frac))
    return (
        F.when(value.isNull(), F.lit(""))
        .when(
            type_name_col.isin("SMALLINT", "INTEGER", "SERIAL", "BIGINT", "INT8"),
            F.coalesce(value.try_cast("bigint").cast("string"), value),
        )
        .when(
            type_name_col.isin("SMALLFLOAT", "REAL", "FLOAT", "DOUBLE"),
            F.coalesce(F.format_string("%.6f", value.try_cast("double")), value),
        )
        .when(
            type_name_col.isin("DECIMAL", "NUMERIC", "MONEY"),
            F.coalesce(F.when(dec.isNotNull(), fixed_point), value),
        )
        .when(
            type_name_col.isin("CHAR", "VARCHAR"),
            F.concat(F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'")),
        )
        .when(type_name_col.isin("DATE", "DATETIME", "INTERVAL"), value)
        .otherwise(F.lit(""))
    )


def cdc_to_csv(committed: DataFrame, schemas: DataFrame, keep: Sequence[str] = ("source", "seq")) -> DataFrame:
    """Export committed changes in the change-log line format, as ``line`` beside the columns ``keep``.

    ``committed`` carries ``table_name`` (from :func:`cdc_capture`) and the
    record's ``header_size``, ``payload_size``, ``scheme`` and ``rec_type``.
    A change line is ``header_size,payload_size,scheme,rec_type,table,OP,seq,
    txn_id,table_id,flags,commit_epoch_s,"v1|v2"`` with the row's values in
    the order of the table's schema current at the change; a truncate line
    has no flags or values.  NULL fields are empty.  Each line ends in LF.
    """
    kept = F.filter("schema", lambda c: F.map_contains_key("row", c["name"]))
    texts = F.transform(kept, lambda c: render_value(c["type_name"], c["type_text"], F.element_at("row", c["name"])))
    values = F.replace(F.coalesce(F.array_join(texts, "|"), F.lit("")), F.lit('"'), F.lit('""'))

    def fields(*names: str) -> Column:
        return F.concat_ws(",", *[F.coalesce(F.col(n).cast("string"), F.lit("")) for n in names])

    head = ("header_size", "payload_size", "scheme", "rec_type", "table_name", "op", "seq", "txn_id", "table_id")
    line = F.when(F.col("rec_type") == TRUNCATE, fields(*head, "commit_epoch_s")).otherwise(
        F.concat(fields(*head, "flags", "commit_epoch_s"), F.lit(',"'), values, F.lit('"'))
    )
    return with_schema(committed, schemas).select(*keep, F.concat(line, F.lit("\n")).alias("line"))


# Byte widths of values in landed row images.  These are the widths of the
# values as written: 8-byte integers for BIGINT and INT8, IEEE floats of 4
# (SMALLFLOAT, REAL) and 8 (FLOAT, DOUBLE) bytes, unscaled 8-byte decimals.
WIRE_WIDTHS = {
    "SMALLINT": 2, "INTEGER": 4, "SERIAL": 4, "BIGINT": 8, "INT8": 8, "SMALLFLOAT": 4, "REAL": 4,
    "FLOAT": 8, "DOUBLE": 8, "DECIMAL": 8, "NUMERIC": 8, "MONEY": 8, "DATE": 4, "DATETIME": 8,
}


def cdc_rows(log: DataFrame, schemas: DataFrame, table_id: int, widths: Mapping[str, int] | None = None) -> DataFrame:
    """Decode one table's row images from change payloads into typed columns.

    Every row is decoded by its own source's schema as of that place in the log
    (``schemas`` comes from :func:`cdc_schemas`).  The result has the columns of
    all versions, each with its type in the longest version that has it; a row
    has NULL in columns that its version lacks, and in all of them if no version precedes it.

    Fixed-width columns come first in the payload, in schema order, then the
    variable-width ones, whose lengths are in ``var_lengths``.  Integers
    decode as big-endian two's complement, SMALLFLOAT/REAL/FLOAT/DOUBLE as IEEE
    floats of their width, decimals as unscaled integers at the declared scale,
    CHAR and VARCHAR as UTF-8 text; other types stay binary.  ``widths``
    overrides the byte widths of :data:`WIRE_WIDTHS`.
    """
    own = schemas.where(F.col("table_id") == table_id)
    rows = with_schema(log.where(F.col("rec_type").isin(*ROW_TYPES) & (F.col("table_id") == table_id)), own)
    columns = F.transform("schema", lambda c: F.struct(c["name"], c["type_name"], c["type_text"]))
    rows = rows.withColumn("_version", F.to_json(columns))
    texts = own.groupBy("source", "seq").agg(
        F.array_sort(F.collect_list(F.struct("position", "name", "type_name", "type_text"))).alias("schema")
    ).select(F.to_json(columns).alias("version")).distinct()
    # One text for each different schema that the table has had.
    versions = sorted((r.version for r in texts.collect()), key=lambda v: (-len(v), v))
    decoded: dict[str, list[Column]] = {}
    kinds: dict[str, DataType] = {}
    for version in versions:
        for name, value in _columns([tuple(c.values()) for c in json.loads(version)], {**WIRE_WIDTHS, **(widths or {})}).items():
            kind = kinds.setdefault(name, rows.select(value).schema[0].dataType)
            decoded.setdefault(name, []).append(F.when(F.col("_version") == version, value.try_cast(kind)))
    return rows.select(
        "source", "seq", "rec_type", "txn_id", "table_id", *[F.coalesce(*values).alias(name) for name, values in decoded.items()]
    )


def _columns(schema_columns: list[tuple[str, str, str]], widths: Mapping[str, int]) -> dict[str, Column]:
    """The value of each column ``(name, type_name, type_text)`` in the payload."""
    exprs: dict[str, Column] = {}
    off = 0
    for name, tname, ttext in schema_columns:
        if tname == "VARCHAR":
            continue
        args = re.search(r"\(\s*(\d+)\s*(?:,\s*(\d+))?\s*\)", ttext or "")
        n = (int(args.group(1)) if args else 1) if tname == "CHAR" else widths.get(tname)
        if n is None:
            exprs[name] = F.lit(None).cast("binary")
            continue
        o = str(off)
        if tname in ("SMALLINT", "INTEGER", "SERIAL", "BIGINT", "INT8"):
            spark_type = {2: "smallint", 4: "int"}.get(n, "bigint")
            exprs[name] = F.expr(f"cast({be_int('payload', o, n)} as {spark_type})")
        elif tname in ("SMALLFLOAT", "REAL", "FLOAT", "DOUBLE"):
            exprs[name] = _ieee("payload", o, n)
        elif tname in ("DECIMAL", "NUMERIC", "MONEY"):
            p = int(args.group(1)) if args else 16
            sc = int(args.group(2)) if args and args.group(2) else 0
            exprs[name] = F.expr(
                f"cast(cast({be_int('payload', o, n)} as decimal(38,0)) / power(10, {sc}) "
                f"as decimal({max(p, sc)},{sc}))"
            )
        elif tname == "CHAR":
            exprs[name] = F.expr(
                f"rtrim(make_valid_utf8(cast(substring(payload, {off + 1}, {n}) as string)))"
            )
        else:
            exprs[name] = F.expr(f"substring(payload, {off + 1}, {n})")
        off += n
    start = F.lit(off + 1)
    var_names = [name for name, tname, _ in schema_columns if tname == "VARCHAR"]
    for i, name in enumerate(var_names):
        prev = F.lit(0)
        for j in range(i):
            prev = prev + F.coalesce(F.get(F.col("var_lengths"), j), F.lit(0))
        exprs[name] = F.make_valid_utf8(
            F.substring(F.col("payload"), start + prev, F.get(F.col("var_lengths"), i)).cast("string")
        )
    return {name: exprs[name] for name, _, _ in schema_columns}


def _ieee(hx: str, off: str, nbytes: int) -> Column:
    """IEEE 754 value of the big-endian bit pattern at ``off``."""
    if nbytes == 4:
        u = be_uint(hx, off, 4)
        sign = f"if({u} >= 2147483648, -1.0D, 1.0D)"
        exp = f"(shiftright({u}, 23) & 255)"
        frac = f"({u} & 8388607)"
        return F.expr(
            f"case when {exp} = 0 then {sign} * {frac} * power(2, -149) "
            f"when {exp} = 255 then if({frac} = 0, {sign} * double('inf'), double('nan')) "
            f"else {sign} * (1 + {frac} / 8388608.0D) * power(2, {exp} - 127) end"
        )
    b = be_int(hx, off, 8)
    sign = f"if({b} < 0, -1.0D, 1.0D)"
    exp = f"(shiftright({b}, 52) & 2047)"
    frac = f"({b} & 4503599627370495)"
    return F.expr(
        f"case when {exp} = 0 then {sign} * {frac} * power(2, -1074) "
        f"when {exp} = 2047 then if({frac} = 0, {sign} * double('inf'), double('nan')) "
        f"else {sign} * (1 + {frac} / 4503599627370496.0D) * power(2, {exp} - 1023) end"
    )


_RECORD = StructType([
    StructField("_place", IntegerType()), StructField("_seq", LongType()), StructField("rec_type", IntegerType()),
    StructField("txn_id", IntegerType()), StructField("table_id", IntegerType()), StructField("flags", IntegerType()),
    StructField("epoch_s", LongType()), StructField("user_id", IntegerType()), StructField("header_size", IntegerType()),
    StructField("payload_size", IntegerType()), StructField("scheme", IntegerType()),
    StructField("var_lengths", ArrayType(IntegerType())), StructField("payload", BinaryType()),
])
# The header fields of each record type, after the 16 bytes that all have.
_HEADERS = {
    BEGIN: (">qiqi", ("_seq", "txn_id", "epoch_s", "user_id")),
    COMMIT: (">qiq", ("_seq", "txn_id", "epoch_s")),
    ROLLBACK: (">qi", ("_seq", "txn_id")),
    **dict.fromkeys(ROW_TYPES, (">qiii", ("_seq", "txn_id", "table_id", "flags"))),
    TRUNCATE: (">qii", ("_seq", "txn_id", "table_id")),
    SCHEMA: (">ii", ("table_id", "flags")),
}


def _log_records(segment: memoryview) -> Iterator[tuple]:
    """The records of known types in a log segment, numbered by their place among all records."""
    at = place = 0
    while at + 16 <= len(segment):
        header_size, payload_size, scheme, rec_type = struct.unpack_from(">IIii", segment, at)
        body, end = at + header_size, at + header_size + payload_size
        if header_size < 16 or end > len(segment):
            return
        layout, names = _HEADERS.get(rec_type, ("", ()))
        if names and 16 + struct.calcsize(layout) <= header_size:
            found = dict(zip(names, struct.unpack_from(layout, segment, at + 16)))
            if rec_type in ROW_TYPES:
                found["var_lengths"] = list(struct.unpack_from(f">{(header_size - 36) // 4}i", segment, at + 36))
            found |= {
                "_place": place, "rec_type": rec_type, "header_size": header_size, "payload_size": payload_size, "scheme": scheme,
                "payload": bytes(segment[body:end]),
            }
            yield tuple(found.get(name) for name in _RECORD.names)
        place += 1
        at = end


def cdc_records(segments: DataFrame) -> DataFrame:
    """Cut landed binary log segments into a record table.

    ``segments`` has ``source``, ``first_seq`` (the log position of the
    segment's first record) and ``value``: big-endian records packed back
    to back, each ``i32 header_size, i32 payload_size, i32 scheme, i32
    rec_type``, then the type's header fields, then the payload.  A segment
    holds whole records.  Records of unknown types, and those whose header is too
    short for their type, are skipped by their total length; records whose header
    carries no seq (schema records) take their position in the log.  A cursor
    cuts each segment in the task that reads it, in time that grows in proportion
    to its length.
    """
    records = cut(segments.select("source", "first_seq", "value"), "value", _log_records, _RECORD)
    seq = F.coalesce("_seq", F.col("first_seq") + F.col("_place"))
    return records.select("source", seq.alias("seq"), *[n for n in _RECORD.names if not n.startswith("_")])


# ------------------------------------------------------------------- audit

def value_audit(log: DataFrame, tables: DataFrame, chunk_span: int = 1 << 16) -> DataFrame:
    """Who changed which value of which captured table, when, from what to what.

    One row for each committed record and column whose old and new value differ.
    Old values of an update come from the before-image right before it in its
    transaction; without one they count as NULL.  ``user_id`` is that of the
    BEGIN that opened the transaction.  Long transactions and ids
    that are used all through the log are spread over many tasks, as in
    :func:`transaction_context`.
    """
    rt, chunk = F.col("rec_type"), F.floor(F.col("seq") / chunk_span)
    steps = fill_within(
        log.select("source", "seq", "rec_type", "txn_id", "table_id", "epoch_s", "user_id", "row"), ["source", "txn_id"], "seq",
        last_before={"control": F.when(rt.isin(*CONTROL_TYPES), rt), "last": F.struct("rec_type", "table_id", "row")},
        first_after={"end": F.when(rt.isin(COMMIT, ROLLBACK), F.struct("rec_type", "epoch_s"))}, chunk=chunk,
    )
    is_open = F.coalesce(F.col("control") == BEGIN, F.lit(False))
    steps = fill_within(
        steps.where((rt == BEGIN) & ~is_open | rt.isin(INSERT, DELETE, UPDAFT) & is_open & (F.col("end.rec_type") == COMMIT)),
        ["source", "txn_id"], "seq", last_before={"opened": F.when(rt == BEGIN, F.struct("user_id"))}, chunk=chunk,
    )
    captured = bounded_broadcast(tables.select("table_id", "table_name", "columns").dropDuplicates(["table_id"]))
    before_image = F.when((F.col("last.rec_type") == UPDBEF) & (F.col("last.table_id") == F.col("table_id")), F.col("last.row"))
    images = steps.where(rt != BEGIN).join(captured, "table_id").select(
        "source", "seq", "table_id", "table_name", op_name().alias("op"), "opened.user_id",
        F.timestamp_seconds("end.epoch_s").alias("changed_at"), "columns",
        F.when(rt == DELETE, F.col("row")).when(rt == UPDAFT, before_image).alias("old"), F.when(rt != DELETE, F.col("row")).alias("new"),
    )
    none = F.array().cast("array<string>")
    names = F.array_union(F.coalesce(F.map_keys("old"), none), F.coalesce(F.map_keys("new"), none))
    values = F.transform(names, lambda n: F.struct(
        n.alias("column_name"), F.try_element_at("old", n).alias("old_value"), F.try_element_at("new", n).alias("new_value")
    ))
    wanted = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]) & (
        F.col("columns").isNull() | F.array_contains("columns", v["column_name"])
    ))
    return images.withColumn("value", F.explode(wanted)).select(
        "source", "seq", "value.column_name", "table_id", "table_name", "op", "user_id", "changed_at", "value.old_value", "value.new_value"
    )


# ---------------------------------------------------------------- replicas

def keyed_changes(log: DataFrame, tables: DataFrame, keys: Mapping[int, Sequence[str]]) -> DataFrame:
    """Committed row records and truncates of the captured tables with the key of their row.

    ``keys`` names the key columns of each table id.  ``at`` is the place in
    the order of delivery: the commit's position, then the record's own.
    ``key`` is NULL for a truncate, and for a record whose row or any key
    value is NULL.  Before-images count as changes here.
    """
    rel = log.select("source", "seq", "rec_type", "txn_id", "table_id", "epoch_s", "row")
    cap = bounded_broadcast(tables.select("table_id", "table_name", "columns").dropDuplicates(["table_id"]))
    key = F.lit(None).cast("array<string>")
    for table_id, names in keys.items():
        values = F.array(*[F.try_element_at("row", F.lit(n)) for n in names])
        key = F.when(F.col("table_id") == table_id, values).otherwise(key)
    return (
        transaction_context(rel)
        .where(F.col("rec_type").isin(*ROW_TYPES, TRUNCATE) & F.col("is_open") & (F.col("term_type") == COMMIT))
        .join(cap, "table_id")
        .withColumn("_key", F.when(F.col("rec_type") != TRUNCATE, key))
        .select(
            "source", "table_id", "table_name", "rec_type", F.struct(F.col("term_seq").alias("commit_seq"), "seq").alias("at"),
            F.col("term_epoch_s").alias("commit_epoch_s"),
            F.when(~F.exists("_key", lambda v: v.isNull()), F.col("_key")).alias("key"),
            F.when(F.col("columns").isNull(), F.col("row"))
            .otherwise(F.map_filter("row", lambda k, v: F.array_contains(F.col("columns"), k))).alias("row"),
        )
    )


def current_rows(changes: DataFrame) -> DataFrame:
    """The rows left in each table after applying :func:`keyed_changes` in order.

    Only the last record of a key matters, and whether its table was emptied
    later, so the log is never replayed: the last record per key is found by
    an aggregate that combines before the shuffle.
    """
    last = changes.where(F.col("key").isNotNull()).groupBy("source", "table_id", "key").agg(
        F.max("at").alias("at"), F.max_by(F.struct("table_name", "rec_type", "row"), "at").alias("r")
    )
    emptied = changes.where(F.col("rec_type") == TRUNCATE).groupBy(
        F.col("source").alias("_source"), F.col("table_id").alias("_table")
    ).agg(F.max("at").alias("emptied"))
    return (
        last.where(F.col("r.rec_type").isin(INSERT, UPDAFT))
        .join(emptied, F.col("source").eqNullSafe(F.col("_source")) & (F.col("table_id") == F.col("_table")), "left")
        .where(F.col("emptied").isNull() | (F.col("at") > F.col("emptied")))
        .select(
            "source", "table_id", "r.table_name", F.array_join("key", "|").alias("row_key"), "at.commit_seq", "at.seq", "r.row"
        )
    )


def row_history(changes: DataFrame, chunk_span: int = 1 << 16) -> DataFrame:
    """Every version of every row in :func:`keyed_changes`, with the commits between which it was valid.

    A transaction shows as a whole, so only a key's last record in it counts.  A version ends
    with the next commit that touches its key or empties its table.  Keys and
    tables that change all through the log are spread over many tasks by log position.
    """
    commit = F.struct(F.col("at.commit_seq").alias("seq"), F.col("commit_epoch_s").alias("epoch_s"))
    chunk = F.floor(F.col("at.commit_seq") / chunk_span)
    last = changes.where(F.col("key").isNotNull()).groupBy("source", "table_id", "key", F.col("at.commit_seq").alias("_commit")).agg(
        F.max("at").alias("at"), F.max_by(F.struct("table_name", "rec_type", "row", "commit_epoch_s"), "at").alias("r")
    ).select("source", "table_id", "key", "at", "r.*")
    touched = fill_within(last, ["source", "table_id", "key"], "at", first_after={"touched": commit}, chunk=chunk)
    emptied = changes.where(F.col("rec_type") == TRUNCATE).select("source", "table_id", "at", "rec_type", "commit_epoch_s")
    versions = fill_within(
        touched.where(F.col("rec_type").isin(INSERT, UPDAFT)).unionByName(emptied, allowMissingColumns=True),
        ["source", "table_id"], "at", first_after={"emptied": F.when(F.col("rec_type") == TRUNCATE, commit)}, chunk=chunk,
    ).where((F.col("rec_type") != TRUNCATE) & ~F.coalesce(F.col("emptied.seq") == F.col("at.commit_seq"), F.lit(False)))
    end = F.least("touched", "emptied")
    return versions.select(
        "source", "table_id", "table_name", F.array_join("key", "|").alias("row_key"), "at.commit_seq", "at.seq",
        F.timestamp_seconds("commit_epoch_s").alias("valid_from"), end["seq"].alias("end_commit_seq"),
        F.timestamp_seconds(end["epoch_s"]).alias("valid_to"), "row",
    )
