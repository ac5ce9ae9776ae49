"""Decoding of binary columns whose character set varies by row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    contains,
    is_valid_utf8,
    lit,
    translate,
    try_validate_utf8,
    when,
)

WINDOWS_1251 = "WIN1251"

_UNASSIGNED_1251 = b"\x98"
_NON_ASCII_BYTES = bytes(range(0x80, 0x100)).replace(_UNASSIGNED_1251, b"")


def decode_windows_1251(raw: Column) -> Column:
    """Decode Windows-1251 bytes, returning null if any byte is unassigned.

    Spark rejects this character set unless a legacy setting is enabled, so the bytes are decoded as Latin-1
    and the non-ASCII characters are then translated.
    """
    text = translate(
        F.decode(raw, "ISO-8859-1"),
        _NON_ASCII_BYTES.decode("latin-1"),
        _NON_ASCII_BYTES.decode("cp1251"),
    )
    return when(~contains(raw, lit(_UNASSIGNED_1251)), text)


def is_decodable(raw: Column, charset: Column) -> Column:
    """Check whether ``decode`` would succeed, at a fraction of the cost of decoding."""
    is_valid_1251 = ~contains(raw, lit(_UNASSIGNED_1251))
    return when(charset == WINDOWS_1251, is_valid_1251).otherwise(
        is_valid_utf8(raw.cast("string"))
    )


def decode(raw: Column, charset: Column) -> Column:
    """Decode bytes as Windows-1251 if ``charset`` is ``WIN1251``, otherwise as UTF-8; return null if malformed."""
    utf8 = try_validate_utf8(raw.cast("string"))
    return when(charset == WINDOWS_1251, decode_windows_1251(raw)).otherwise(utf8)
