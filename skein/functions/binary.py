"""Column expressions that read fixed-width fields out of binary values.

Fields are sliced straight from the binary column (``substring`` on binary
is a constant-time byte slice) and only the few bytes of a field are turned
into hex to read them as a number, so the whole decode stays inside Spark's
SQL expression engine with no Python per row.  Offsets are 0-based byte
offsets given as SQL expressions; a field that does not fit in the value
reads as NULL instead of a partial number.
"""

from __future__ import annotations


def fits(b: str, off: str, nbytes: int | str) -> str:
    """SQL condition: bytes [off, off + nbytes) lie inside binary ``b``."""
    return f"(octet_length({b}) >= ({off}) + ({nbytes}))"


def _slice_hex(b: str, off: str, nbytes: int | str) -> str:
    return f"hex(substring({b}, cast(({off}) + 1 as int), cast({nbytes} as int)))"


def be_uint(b: str, off: str, nbytes: int) -> str:
    """SQL expression for an unsigned big-endian integer, NULL if out of range."""
    return (
        f"if({fits(b, off, nbytes)}, "
        f"cast(conv({_slice_hex(b, off, nbytes)}, 16, 10) as bigint), cast(null as bigint))"
    )


def be_int(b: str, off: str, nbytes: int) -> str:
    """SQL expression for a signed (two's complement) big-endian integer."""
    if nbytes >= 8:
        # A negative target base makes conv() read the digits as a signed 64-bit value.
        return (
            f"if({fits(b, off, nbytes)}, "
            f"cast(conv({_slice_hex(b, off, 8)}, 16, -10) as bigint), cast(null as bigint))"
        )
    u = be_uint(b, off, nbytes)
    half = 1 << (8 * nbytes - 1)
    full = 1 << (8 * nbytes)
    return f"if({u} >= {half}, {u} - {full}, {u})"


def hex_pairs(hex_expr: str) -> str:
    """SQL: upper-case hex byte pairs joined by single spaces ('0A 1B')."""
    return f"trim(regexp_replace({hex_expr}, '(..)', '$1 '))"


def dotted(hex_expr: str) -> str:
    """SQL: bytes as dotted decimal, one number per byte (an IPv4 address for 4 bytes)."""
    return (
        f"array_join(transform(regexp_extract_all({hex_expr}, '(..)', 1), "
        f"b -> cast(conv(b, 16, 10) as int)), '.')"
    )


def mac(hex_expr: str) -> str:
    """SQL: lower-case hex pairs joined by ':' (an Ethernet address for 6 bytes)."""
    return f"lower(array_join(regexp_extract_all({hex_expr}, '(..)', 1), ':'))"


def slice_hex(b: str, off: str, nbytes: int | str) -> str:
    """SQL: hex text of ``nbytes`` bytes of ``b`` at ``off``."""
    return _slice_hex(b, off, nbytes)
