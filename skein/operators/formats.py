"""Format conversion: delimited text, JSON and XML records, and typed documents.

CSV work is column expressions (split or a quote-aware regex, then a map
of named cells).  XML and exact-text JSON conversion go through the
Arrow-batched helpers of :mod:`skein.functions.xmltools`; a malformed
record gets an ``error`` and never fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions import xmltools as X
from skein.functions.hl7text import xml_escape

DEFAULT_COLUMNS = ("column1", "column2")


def _rx_char(c: str) -> str:
    return "\\x{%x}" % ord(c)


def csv_cells(line: Column, sep: str = ",", quote: str | None = None) -> Column:
    """Cells of a trimmed line cut on the literal ``sep``; empty cells kept.

    With ``quote``, separators inside a quoted cell do not cut, the
    enclosing quotes are removed and a doubled quote becomes one.
    """
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    if not quote:
        return F.split(trimmed, "\\Q" + sep + "\\E", -1)
    q, s = _rx_char(quote), _rx_char(sep)
    cell = f"((?:{q}(?:[^{q}]|{q}{q})*+{q}|[^{q}{s}]|{q})*+)(?:{s}|$)"
    raw = F.regexp_extract_all(F.concat(trimmed, F.lit(sep)), F.lit(cell), F.lit(1))
    # The extra separator makes the last cell end with one; the final empty match is dropped.
    raw = F.slice(raw, 1, F.greatest(F.size(raw) - 1, F.lit(0)))
    dq = quote + quote

    def unquote(c: Column) -> Column:
        enclosed = (F.length(c) >= 2) & c.startswith(quote) & c.endswith(quote)
        inner = F.substring(c, 2, F.length(c) - 2)
        return F.when(enclosed, F.replace(inner, F.lit(dq), F.lit(quote))).otherwise(c)

    return F.transform(raw, unquote)


def named_cells(cells: Column, columns: Sequence[str]) -> Column:
    """Cells as a map: cell i is named ``columns[i]``, else ``column<i>``; a later equal name wins.

    Only a surplus cell can repeat a configured name, and only one whose
    number ``i`` gives ``column<i>`` equal to that name, so the set of names
    that can be overwritten is known from ``columns`` alone.
    """
    cols = list(columns)
    names = F.array(*[F.lit(c) for c in cols]) if cols else F.array().cast("array<string>")
    named = F.transform(
        cells,
        lambda v, i: F.struct(
            F.coalesce(F.get(names, i), F.concat(F.lit("column"), i.cast("string"))).alias("k"),
            v.alias("v"),
        ),
    )
    # A configured name column<k> at position j is taken over by cell k
    # (a surplus cell) when the line has more than k cells.
    clash = [(j, int(c[6:])) for j, c in enumerate(cols)
             if c.startswith("column") and c[6:].isdigit() and str(int(c[6:])) == c[6:] and int(c[6:]) >= len(cols)]
    if not clash:
        return F.map_from_entries(named)

    def overwritten(i: Column) -> Column:
        cond = None
        for j, k in clash:
            c = (i == j) & (F.size(cells) > k)
            cond = c if cond is None else cond | c
        return cond

    return F.map_from_entries(F.filter(named, lambda e, i: ~overwritten(i)))


def csv_to_fields(df: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS, sep: str = ",",
                  quote: str | None = None, col: str = "body") -> DataFrame:
    """Add ``fields``: the map of named cells of each line."""
    d = df.withColumn("_cells", csv_cells(F.col(col), sep, quote))
    return d.withColumn("fields", named_cells(F.col("_cells"), columns)).drop("_cells")


def sorted_entries(m: Column) -> Column:
    return F.array_sort(F.map_entries(m))


def csv_to_json(df: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS, sep: str = ",",
                quote: str | None = None, col: str = "body") -> DataFrame:
    """Add ``json``: an object of string cells with keys in code-point order, then LF."""
    d = csv_to_fields(df, columns, sep, quote, col).withColumnRenamed("fields", "_fields")
    obj = F.to_json(F.map_from_entries(sorted_entries(F.col("_fields"))))
    return d.withColumn("json", F.concat(obj, F.lit("\n"))).drop("_fields")


def csv_to_xml(df: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS, sep: str = ",",
               quote: str | None = None, col: str = "body") -> DataFrame:
    """Add ``xml``: a declaration and a ``csvData`` element of named cells, then LF."""
    d = csv_to_fields(df, columns, sep, quote, col).withColumnRenamed("fields", "_fields")
    cells = F.array_join(
        F.transform(
            sorted_entries(F.col("_fields")),
            lambda e: F.concat(
                F.lit("<"), e["key"], F.lit(">"), xml_escape(e["value"]), F.lit("</"), e["key"], F.lit(">")
            ),
        ),
        "",
    )
    xml = F.concat(F.lit(X.XML_DECLARATION + "<csvData>"), cells, F.lit("</csvData>\n"))
    return d.withColumn("xml", xml).drop("_fields")


def json_to_xml(df: DataFrame, col: str = "body") -> DataFrame:
    """Add ``xml`` and ``error``: a ``jsonData`` document for JSON objects, else an error message."""
    r = X.json_to_xml_text(F.col(col))
    return df.withColumn("_jx", r).withColumn("xml", F.col("_jx.xml")).withColumn(
        "error", F.col("_jx.error")
    ).drop("_jx")


def xml_to_json(df: DataFrame, col: str = "body") -> DataFrame:
    """Add ``json`` and ``error``: the document as JSON with the root as the top key.

    Attributes become keys, repeated children arrays, and text next to
    child elements ``content``; values stay text.
    """
    r = X.xml_to_json_text(F.col(col))
    return df.withColumn("_xj", r).withColumn("json", F.col("_xj.json")).withColumn(
        "error", F.col("_xj.error")
    ).drop("_xj")


def xml_columns(df: DataFrame, paths: Mapping[str, str], col: str = "body") -> DataFrame:
    """One string column per named XPath; all NULL when the document is not well-formed.

    Well-formedness is checked first, and Spark's own ``xpath_string``
    then runs only on documents that passed.
    """
    d = df.withColumn("_xml_ok", F.coalesce(X.well_formed(F.col(col)), F.lit(False)))
    for name, path in paths.items():
        d = d.withColumn(name, X.guarded_xpath_string(F.col(col), F.col("_xml_ok"), path))
    return d.drop("_xml_ok")


def xml_leaves(df: DataFrame, keep: Sequence[str], col: str = "body") -> DataFrame:
    """One row per text-only element in document order, with its dotted path."""
    return df.select(*keep, F.posexplode(X.leaves(F.col(col))).alias("leaf_no", "_l")).select(
        *keep, F.col("leaf_no").cast("int").alias("leaf_no"), F.col("_l.path").alias("path"),
        F.col("_l.text").alias("text"),
    )


def feed_entries(df: DataFrame, origin: str, split_entries: bool = True, col: str = "body") -> DataFrame:
    """RSS items or Atom entries, one row each; or one row per feed document when not splitting."""
    d = df.select(F.col(origin).alias("origin"), F.col(col).alias("_doc"), X.feed_items(F.col(col)).alias("_f"))
    d = d.where(F.col("_f.is_feed"))
    if not split_entries:
        return d.select(
            "origin", F.lit(None).cast("int").alias("entry_no"), F.col("_f.title").alias("title"),
            F.col("_doc").alias("entry"),
        )
    return d.select("origin", F.posexplode("_f.entries").alias("entry_no", "_e")).select(
        "origin", F.col("entry_no").cast("int").alias("entry_no"), F.col("_e.title").alias("title"),
        F.col("_e.entry").alias("entry"),
    )


# Index mapping of access-log documents: field name to type.
ACCESS_LOG_MAPPING = {
    "timestamp": "date:dd/MMM/yyyy:HH:mm:ss Z", "bytes": "float", "clientip": "string",
    "verb": "string", "request": "string", "response": "integer",
}


def conform_documents(df: DataFrame, mapping: Mapping[str, str], col: str = "body") -> DataFrame:
    """Type the fields of JSON documents by an index mapping.

    ``date:<pattern>`` fields parse with the pattern (English month names)
    and convert to UTC; ``float`` and ``integer`` fields are NULL when not
    numbers; a value that does not convert is NULL and the row stays.
    """
    out = {}
    for field, kind in mapping.items():
        raw = F.get_json_object(F.col(col), f"$.{field}")
        if kind.startswith("date:"):
            out[field] = F.try_to_timestamp(raw, F.lit(kind[5:]))
        elif kind == "float":
            out[field] = raw.try_cast("float")
        elif kind == "integer":
            out[field] = raw.try_cast("int")
        else:
            out[field] = raw
    return df.select("*", *[c.alias(f"_doc_{k}") for k, c in out.items()])


def pubsub_envelope(df: DataFrame, payload_only: bool = False) -> DataFrame:
    """Drop empty payloads; emit the payload, or a flat JSON object of attributes, PublishTime and data.

    The two fixed keys win over attributes of the same name; keys are in
    code-point order and every value is a properly escaped JSON string.
    """
    kept = df.where(F.col("data").isNotNull() & (F.octet_length("data") > 0))
    payload = F.make_valid_utf8(F.col("data").cast("string"))
    if payload_only:
        return kept.select("message_id", payload.alias("event"))
    attrs = F.map_filter(
        F.coalesce(F.col("attributes"), F.create_map().cast("map<string,string>")),
        lambda k, v: ~k.isin("PublishTime", "data"),
    )
    fixed = F.create_map(
        F.lit("PublishTime"), F.unix_millis(F.col("publish_time")).cast("string"),
        F.lit("data"), payload,
    )
    merged = F.map_from_entries(F.array_sort(F.map_entries(F.map_concat(attrs, fixed))))
    return kept.select("message_id", F.to_json(merged).alias("event"))
