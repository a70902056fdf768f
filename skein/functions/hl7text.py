"""Column expressions for HL7 v2 text: delimiters, escape-aware splitting, escapes.

Every message carries its own delimiters in the five characters after
``MSH`` (field, component, repetition, escape, subcomponent), so split
patterns are per-row columns built from those characters.  Splitting
honours escapes: the three-character escapes ``\\F\\ \\S\\ \\R\\ \\T\\ \\E\\``
and an escape character followed by a separator never split.  Pieces are
taken with one regular expression whose alternation tries the escapes
first, so the tokenizer is a single JVM-side ``regexp_extract_all``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CR = "\r"
ESCAPE_LETTERS = "EFRST"  # \E\ escape, \F\ field, \R\ repetition, \S\ component, \T\ subcomponent


def rx(c: Column) -> Column:
    """A regular expression matching the single character ``c`` literally."""
    return F.concat(F.lit("\\x{"), F.conv(F.ascii(c).cast("string"), 10, 16), F.lit("}"))


class Delims:
    """Per-row delimiter columns of a message body (NULL unless it starts with MSH)."""

    def __init__(self, body: Column):
        ok = body.startswith("MSH") & (F.length(body) >= 8)
        d = F.when(ok, F.substring(body, 4, 5))
        self.all = d
        self.field = F.substring(d, 1, 1)
        self.comp = F.substring(d, 2, 1)
        self.rep = F.substring(d, 3, 1)
        self.esc = F.substring(d, 4, 1)
        self.sub = F.substring(d, 5, 1)


def delim_columns(delims: Column) -> dict[str, Column]:
    """The five delimiter characters of a 5-character delimiter column."""
    return {
        "field": F.substring(delims, 1, 1),
        "comp": F.substring(delims, 2, 1),
        "rep": F.substring(delims, 3, 1),
        "esc": F.substring(delims, 4, 1),
        "sub": F.substring(delims, 5, 1),
    }


def _separator_class(delims: Column) -> Column:
    d = delim_columns(delims)
    return F.concat(F.lit("["), rx(d["field"]), rx(d["comp"]), rx(d["rep"]), rx(d["sub"]), F.lit("]"))


def split_escaped(text: Column, sep: Column, delims: Column) -> Column:
    """Split ``text`` on ``sep`` where it is not part of an escape; trailing empties kept.

    Text without the escape character takes the plain literal split.
    """
    esc = delim_columns(delims)["esc"]
    e = rx(esc)
    token = F.concat(
        F.lit("((?:"), e, F.lit(f"[{ESCAPE_LETTERS}]"), e, F.lit("|"), e, _separator_class(delims),
        F.lit("|[^"), rx(sep), F.lit("])*+)"), rx(sep),
    )
    plain = F.split(text, F.concat(F.lit("\\Q"), sep, F.lit("\\E")), -1)
    escaped = F.regexp_extract_all(F.concat(text, sep), token, F.lit(1))
    return F.when(F.instr(text, esc) == 0, plain).otherwise(escaped)


def unescape(text: Column, delims: Column) -> Column:
    """Decode HL7 escapes in one pass; unknown escapes stay as they are.

    ``\\E\\`` is the escape character, ``\\F\\ \\S\\ \\R\\ \\T\\`` the field,
    component, repetition and subcomponent separators, and the escape
    character before a separator is that separator.
    """
    d = delim_columns(delims)
    e = rx(d["esc"])
    piece = F.concat(
        e, F.lit(f"[{ESCAPE_LETTERS}]"), e, F.lit("|"), e, _separator_class(delims),
        F.lit("|[^"), e, F.lit("]+|"), e,
    )
    pieces = F.regexp_extract_all(text, piece, F.lit(0))

    def decode(p: Column) -> Column:
        letter = F.substring(p, 2, 1)
        three = (F.length(p) == 3) & (F.substring(p, 1, 1) == d["esc"]) & (F.substring(p, 3, 1) == d["esc"])
        return (
            F.when(three & (letter == "E"), d["esc"])
            .when(three & (letter == "F"), d["field"])
            .when(three & (letter == "S"), d["comp"])
            .when(three & (letter == "R"), d["rep"])
            .when(three & (letter == "T"), d["sub"])
            .when((F.length(p) == 2) & (F.substring(p, 1, 1) == d["esc"]), letter)
            .otherwise(p)
        )

    decoded = F.array_join(F.transform(pieces, decode), "")
    return F.when(text.isNull(), None).when(F.instr(text, d["esc"]) == 0, text).otherwise(decoded)


def escape(text: Column, delims: Column) -> Column:
    """Encode text for the wire: the escape character first, then the separators."""
    d = delim_columns(delims)
    e = d["esc"]
    out = F.replace(text, e, F.concat(e, F.lit("E"), e))
    out = F.replace(out, d["field"], F.concat(e, F.lit("F"), e))
    out = F.replace(out, d["comp"], F.concat(e, F.lit("S"), e))
    out = F.replace(out, d["rep"], F.concat(e, F.lit("R"), e))
    out = F.replace(out, d["sub"], F.concat(e, F.lit("T"), e))
    return out


def xml_escape(text: Column) -> Column:
    """Escape ``& < >`` for XML text."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def segment_texts(body: Column) -> Column:
    """Segments of a body: split on CR, empty pieces dropped."""
    return F.filter(F.split(body, CR, -1), lambda s: s != "")


def segment_fields(seg: Column, delims: Column) -> Column:
    """Fields of one segment after its type, still escaped; for MSH the first is MSH-2."""
    sep = delim_columns(delims)["field"]
    rest = F.substring(seg, 5, 1 << 30)
    return F.when(F.length(seg) <= 3, F.array().cast("array<string>")).otherwise(
        split_escaped(rest, sep, delims)
    )


def field_at(seg_type: Column, fields: Column, delims: Column, n: int | Column) -> Column:
    """Raw text of field ``n`` in standard numbering (MSH-1 is the field separator)."""
    n = F.lit(n) if isinstance(n, int) else n
    is_msh = seg_type == "MSH"
    sep = delim_columns(delims)["field"]
    return (
        F.when(is_msh & (n == 1), sep)
        .when(is_msh, F.get(fields, n - 2))
        .otherwise(F.get(fields, n - 1))
    )


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)
