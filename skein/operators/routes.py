"""Message routes: filter, split and decorate message bodies.

A route applies at most one filter to the whole body, then at most one
split, then stamps each piece with a prefix and a suffix.  Everything but
the XML steps is a plain column expression in one stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions import xmltools as X


def text_body(value: str | Column = "value") -> Column:
    """Binary value decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def decoded(df: DataFrame, keep: tuple[str, ...] = ("msg_id", "offset")) -> DataFrame:
    """Rows with a value, as ``keep`` columns plus ``body``."""
    return df.where(F.col("value").isNotNull()).select(*keep, text_body().alias("body"))


def drop_empty(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop null and zero-length events; white space counts as content."""
    return df.where(F.col(col).isNotNull() & (F.octet_length(col) > 0))


def filter_regex(df: DataFrame, pattern: str, col: str = "body") -> DataFrame:
    """Keep rows whose whole body matches the (Java) regular expression."""
    return df.where(F.col(col).rlike(f"\\A(?:{pattern})\\z"))


def filter_contains(df: DataFrame, text: str, col: str = "body") -> DataFrame:
    return df.where(F.col(col).contains(text))


def filter_starts_with(df: DataFrame, text: str, col: str = "body") -> DataFrame:
    return df.where(F.col(col).startswith(text))


def filter_ends_with(df: DataFrame, text: str, col: str = "body") -> DataFrame:
    return df.where(F.col(col).endswith(text))


def filter_xpath(
    df: DataFrame, expr: str, namespaces: Mapping[str, str] | None = None, col: str = "body"
) -> DataFrame:
    """Keep well-formed XML bodies for which the path test holds; others are dropped."""
    return df.where(F.coalesce(X.xpath_test(F.col(col), expr, namespaces), F.lit(False)))


def _pieces(df: DataFrame, pieces: Column) -> DataFrame:
    cols = [c for c in df.columns if c != "body"]
    out = df.select(*cols, F.posexplode(pieces).alias("part_no", "piece"))
    return out.withColumn("part_no", F.col("part_no").cast("int"))


def split_token(df: DataFrame, token: str, col: str = "body") -> DataFrame:
    """One row per non-empty piece between matches of ``token``; part_no counts empty pieces too."""
    out = _pieces(df, F.split(F.col(col), token, -1))
    return out.where(F.col("piece") != "")


def split_xml_tag(df: DataFrame, tag: str, col: str = "body") -> DataFrame:
    """One row per outermost element with the tag, as its exact source text."""
    return _pieces(df, X.outer_elements(F.col(col), tag)).withColumnRenamed("piece", "element")


def split_xpath(
    df: DataFrame, expr: str, namespaces: Mapping[str, str] | None = None, col: str = "body"
) -> DataFrame:
    """One row per node selected by the path in each well-formed body."""
    nodes = F.coalesce(X.xpath_nodes(F.col(col), expr, namespaces), F.array().cast("array<string>"))
    return _pieces(df, nodes).withColumnRenamed("piece", "node")


TOKENS = ("#HOSTNAME", "#HOSTIP", "#TIMESTAMP", "#CRLF", "#LF")
CHOICES = {"nothing": "", "LF": "#LF", "CRLF": "#CRLF", "host name": "#HOSTNAME", "host IP": "#HOSTIP",
           "epoch milliseconds": "#TIMESTAMP"}


def render_template(template: str, host_name: str, host_ip: str, stamp_ms: int) -> str:
    """Resolve the host, time and line-break tokens of a prefix or suffix template."""
    return (
        template.replace("#HOSTNAME", host_name)
        .replace("#HOSTIP", host_ip)
        .replace("#TIMESTAMP", str(int(stamp_ms)))
        .replace("#CRLF", "\r\n")
        .replace("#LF", "\n")
    )


def decorate(
    df: DataFrame, prefix: str = "", suffix: str = "", host_name: str = "", host_ip: str = "",
    stamp_ms: int = 0, col: str = "body",
) -> DataFrame:
    """body = prefix + body + suffix, with the templates resolved once for the run."""
    p = render_template(prefix, host_name, host_ip, stamp_ms)
    s = render_template(suffix, host_name, host_ip, stamp_ms)
    return df.withColumn(col, F.concat(F.lit(p), F.col(col), F.lit(s)))


@dataclass(frozen=True)
class Route:
    """A configured route: one optional filter, one optional split, a prefix and a suffix."""

    filter: tuple[str, object] | None = None  # (kind, argument): regex, xpath, contains, starts_with, ends_with
    split: tuple[str, object] | None = None  # (kind, argument): token, xpath, xml_tag
    prefix: str = ""
    suffix: str = ""
    namespaces: Mapping[str, str] | None = None


def route(
    df: DataFrame, r: Route, host_name: str = "", host_ip: str = "", stamp_ms: int = 0
) -> DataFrame:
    """Run a route over rows with ``body``; output one row per piece with ``part_no`` and ``body``."""
    out = df
    if r.filter is not None:
        kind, arg = r.filter
        fn = {
            "regex": filter_regex, "contains": filter_contains, "starts_with": filter_starts_with,
            "ends_with": filter_ends_with,
        }.get(kind)
        if kind == "xpath":
            out = filter_xpath(out, str(arg), r.namespaces)
        elif fn is not None:
            out = fn(out, str(arg))
        else:
            raise ValueError(f"unknown filter {kind!r}")
    if r.split is None:
        out = out.withColumn("part_no", F.lit(0))
    else:
        kind, arg = r.split
        if kind == "token":
            out = split_token(out, str(arg))
        elif kind == "xpath":
            out = split_xpath(out, str(arg), r.namespaces).withColumnRenamed("node", "piece")
        elif kind == "xml_tag":
            out = split_xml_tag(out, str(arg)).withColumnRenamed("element", "piece")
        else:
            raise ValueError(f"unknown split {kind!r}")
        out = out.where(F.col("piece") != "").withColumnRenamed("piece", "body")
    return decorate(out, r.prefix, r.suffix, host_name, host_ip, stamp_ms)
