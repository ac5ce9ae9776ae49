"""Type coercion from manually entered text to numbers, timestamps and booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

MAX_CODE = 255
MAX_BIGINT = 2**63 - 1

_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+) *\z"
_WHOLE_NUMBER = r"\A *([+-]?[0-9]+)(?:\.0*)? *\z"
_ZERO_AFTER_DOT = r"\A *[+-]?\.0+ *\z"
_DOTTED_DATE = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
_ISO_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def to_integer(text: Column) -> Column:
    """Parse ``7``, ``+7``, ``07``, ``7.`` or ``7.0`` as a bigint; null if non-numeric, fractional or out of range."""
    parsed = regexp_extract(text, _WHOLE_NUMBER, 1).try_cast("bigint")
    return coalesce(parsed, when(text.rlike(_ZERO_AFTER_DOT), 0))


def to_code(text: Column) -> Column:
    """Parse a code with ``to_integer``, returning null for non-numeric text and -1 for a fraction or overflow.

    Valid codes are never negative, so a range check can distinguish an invalid number from non-numeric text.
    ``7d`` and ``1F`` count as non-numeric, although a cast to double would accept them.
    """
    return coalesce(to_integer(text), when(text.rlike(_NUMBER), -1))


def to_bigint_strict(value: Column, column_name: str) -> Column:
    """Convert a value of any type to bigint. Nulls are preserved; any other non-integer value fails the job."""
    text = value.cast("string")
    error = raise_error(concat(lit(f"{column_name} is not an integer: "), text))
    return when(value.isNotNull(), coalesce(to_integer(text), error))


def to_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``dd.MM.yyyy``; return null for malformed or invalid dates."""
    iso_text = regexp_replace(trim(text), _DOTTED_DATE, "$3-$2-$1")
    return when(iso_text.rlike(_ISO_TIME), iso_text.try_cast("timestamp_ntz"))


def to_date(text: Column) -> Column:
    """Parse text with ``to_local_time`` and cast the result to a date."""
    return to_local_time(text).cast("date")


def parse_star_flag(text: Column) -> Column:
    """Parse a source boolean flag: exactly ``*`` is true, and everything else, including null, is false."""
    return text.eqNullSafe("*")
