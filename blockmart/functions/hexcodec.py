"""Column expressions for hex-encoded chain data.

Everything here is built from Spark's own SQL functions, so it stays inside
whole-stage code generation, except for integers wider than 64 bits: no Spark
numeric type holds a 256-bit word (``DECIMAL`` stops at 38 digits), so those
few go through small Arrow-batched helpers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

WORD_HEX = 64  # hex digits in a 32-byte ABI word

def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_0x(c: Column | str) -> Column:
    """Hex text without its ``0x`` prefix (either case)."""
    c = col_(c)
    return F.when(F.lower(F.substring(c, 1, 2)) == "0x", F.substring(c, 3, 1 << 30)).otherwise(c)


def word(hex_text: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) 32-byte word of ``0x`` hex data, or null if the data is shorter."""
    body = strip_0x(hex_text)
    start = 1 + WORD_HEX * index
    return F.when(
        F.length(body) >= start + WORD_HEX - 1, F.substring(body, start, WORD_HEX)
    )


def address_from_word(w: Column | str) -> Column:
    """``0x`` plus the last 40 hex digits of a topic or data word, in lower case."""
    w = col_(w)
    return F.when(w.isNotNull(), F.concat(F.lit("0x"), F.lower(F.substring(w, -40, 40))))


def uint256_text(hex_digits: Column | str) -> Column:
    """Exact unsigned decimal text of up to 64 hex digits (no ``0x``), no leading zeros.

    Values below 2^64 stay in the JVM (``conv``).  Wider values, which no Spark
    numeric type holds, go through an Arrow-batched helper; narrow rows reach it
    as nulls, so it only does work for the wide ones.  Empty or null input
    gives null.
    """
    raw = col_(hex_digits)
    h = F.lpad(F.lower(raw), WORD_HEX, "0")
    narrow = F.substring(h, 1, WORD_HEX - 16) == F.lit("0" * (WORD_HEX - 16))
    return (
        F.when(raw.isNull() | (F.length(raw) == 0), F.lit(None).cast("string"))
        .when(narrow, F.conv(F.substring(h, WORD_HEX - 15, 16), 16, 10))
        .otherwise(_wide_hex_to_decimal(F.when(~narrow, h)))
    )


@pandas_udf(StringType())
def _wide_hex_to_decimal(values: pd.Series) -> pd.Series:
    return values.map(lambda h: None if h is None else str(int(h, 16)))


def small_uint(hex_digits: Column | str) -> Column:
    """A hex word as a long when its value is below 2^63, else null (never an overflow error)."""
    h = F.lpad(F.lower(col_(hex_digits)), WORD_HEX, "0")
    fits = (F.substring(h, 1, WORD_HEX - 16) == F.lit("0" * (WORD_HEX - 16))) & (
        F.substring(h, WORD_HEX - 15, 1) < F.lit("8")
    )
    return F.when(fits & (F.length(col_(hex_digits)) > 0), F.conv(F.substring(h, WORD_HEX - 15, 16), 16, 10).cast("long"))


def uint256_word(hex_text: Column | str, index: int) -> Column:
    """Decimal text of the ``index``-th 32-byte word of ``0x`` hex data."""
    return uint256_text(word(hex_text, index))


def topic_uint(topics: Column | str, index: int) -> Column:
    """Decimal text of ``topics[index]`` (0-based; null when absent)."""
    return uint256_text(strip_0x(F.get(col_(topics), index)))


def topic_address(topics: Column | str, index: int) -> Column:
    """Address held in ``topics[index]`` (0-based; null when absent)."""
    return address_from_word(F.get(col_(topics), index))


def bytes_hex(data: Column | str, position: int, length: int) -> Column:
    """Lower-case hex of ``length`` bytes of binary data from 1-based ``position``."""
    return F.lower(F.hex(F.substring(col_(data), position, length)))


def address_from_bytes(data: Column | str, position: int) -> Column:
    """``0x`` and the lower-case hex of the 20 bytes at 1-based ``position``."""
    return F.concat(F.lit("0x"), bytes_hex(data, position, 20))


def uint_from_bytes(data: Column | str, position: int, length: int = 32) -> Column:
    """Exact decimal text of a big-endian unsigned integer held in binary data."""
    return uint256_text(bytes_hex(data, position, length))


def selector(data: Column | str) -> Column:
    """The 4-byte function selector of call data, as 8 lower-case hex digits."""
    return bytes_hex(data, 1, 4)


def decimal_text_to_address(c: Column | str) -> Column:
    """Render a decimal integer (any size) as ``0x`` plus 40 lower-case hex digits."""
    return _decimal_to_address(col_(c))


@pandas_udf(StringType())
def _decimal_to_address(values: pd.Series) -> pd.Series:
    def render(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        text = str(v).strip()
        if not text.isdigit():
            return None
        return "0x" + format(int(text), "040x")

    return values.map(render)
