"""Binary encodings of log keys and values.

Keys travel as 4-byte big-endian two's-complement integers, values as UTF-8 text. The
expressions avoid casts that ANSI mode rejects (integer to binary) and do the sign step in
BIGINT so the largest keys cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BYTES = 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_int_key(key: str | Column) -> Column:
    """INT -> 4 bytes, big-endian two's complement; null stays null."""
    k = _col(key).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(k), 2 * KEY_BYTES, "0"))


def key_is_well_formed(key: str | Column) -> Column:
    """True for a null key or a key of exactly 4 bytes."""
    k = _col(key)
    return k.isNull() | (F.octet_length(k) == KEY_BYTES)


def decode_int_key(key: str | Column) -> Column:
    """4 bytes, big-endian two's complement -> INT. Only call on well-formed keys."""
    unsigned = F.conv(F.hex(_col(key)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return signed.cast("int")


def encode_utf8(value: str | Column) -> Column:
    """Text -> UTF-8 bytes; null stays null, the empty string gives zero bytes."""
    return F.encode(_col(value), "UTF-8")


def decode_utf8(value: str | Column) -> Column:
    """UTF-8 bytes -> text; each maximal ill-formed sequence becomes one U+FFFD and a
    leading byte-order mark is kept as U+FEFF."""
    return F.make_valid_utf8(_col(value))
