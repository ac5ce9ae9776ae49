"""Pseudonymous object ids, derived from an object's radio group and cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    substring,
    trim,
    when,
)

OBJECT_ID = "object_id_anon"

# Sentinel ids for an incomplete key and for group 0, which is the monitoring desk itself.
UNKNOWN_ID = "unknown_id"
SYSTEM_ID = "system_id"

ID_DIGITS = 8
SHA256_DIGITS = 64


def row_object_id(digits: int = ID_DIGITS, salt: str | None = None) -> Column:
    """Return a source row's object id: the SHA-256 hex prefix of ``[<salt>:]<grp>-<mdm>``, or a sentinel."""
    if not 1 <= digits <= SHA256_DIGITS:
        raise ValueError(f"an id has 1 to {SHA256_DIGITS} digits, not {digits}")
    group = col("grp").cast("string")
    salted_group = concat(lit(f"{salt}:"), group) if salt else group
    return _object_id(col("grp") == 0, salted_group, col("mdm"), digits)


def line_object_id() -> Column:
    """Return the object id for a dump line's text key. The group is normalized as a number; the cell is used as is."""
    group = _normalize_group(col("grp"))
    return _object_id(group == "0", group, col("mdm"), ID_DIGITS)


def has_object_key() -> Column:
    """Check whether a source row identifies one object. Unlike a filter on the id, this supports predicate pushdown."""
    return (col("grp") != 0) & col("mdm").isNotNull()


def is_sentinel(object_id_anon: Column) -> Column:
    """Check whether an id is the unknown or system sentinel."""
    return object_id_anon.isin(UNKNOWN_ID, SYSTEM_ID)


def _object_id(is_system: Column, group: Column, cell: Column, digits: int) -> Column:
    """Build the id as a non-nullable expression, so joins add no null filter that would hash every row twice."""
    digest = sha2(concat(group, lit("-"), cell.cast("string")), 256)
    sentinel_or_hash = when(is_system & cell.isNotNull(), SYSTEM_ID).otherwise(
        substring(digest, 1, digits)
    )
    return coalesce(sentinel_or_hash, lit(UNKNOWN_ID)).alias(OBJECT_ID)


def _normalize_group(text: Column) -> Column:
    """Normalize a manually entered group of any length to a canonical decimal string; non-integers map to -1."""
    trimmed = trim(text)
    return (
        when(trimmed.rlike(r"\A[+-]?0+\z"), "0")
        .when(
            trimmed.rlike(r"\A[+-]?[0-9]+\z"),
            regexp_replace(trimmed, r"\A\+?(-?)0*", "$1"),
        )
        .when(text.isNotNull(), "-1")
    )
