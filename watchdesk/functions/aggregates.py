"""Aggregation helpers for pre-aggregated counts and compact id sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    shiftright,
    when,
)

# Ids that differ only in this many low bits share a range, so an offset within the range fits in two bytes.
RANGE_BITS = 15


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over matching rows, or return 0 if none match: ``count_if`` for pre-aggregated rows."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))


def bitmap_word_index(id_col: str) -> Column:
    """Return the index of the 64-bit bitmap word containing the id, aliased as ``word``."""
    return shiftright(id_col, 6).alias("word")


def bitmap_bit_mask(id_col: str) -> Column:
    """Return the id's bit mask within the word at ``bitmap_word_index``, for use with ``bit_or``."""
    return expr(f"shiftleft(1L, int({id_col} & 63))")


def id_range(id_col: str) -> Column:
    """Return the index of the contiguous range containing the id, aliased as ``id_range``."""
    return shiftright(id_col, RANGE_BITS).alias("id_range")


def collect_ids_in_range(id_col: str) -> Column:
    """Collect a group's distinct ids within one ``id_range`` as offsets, two bytes each regardless of sparsity."""
    return collect_set(col(id_col).bitwiseAND((1 << RANGE_BITS) - 1).cast("smallint"))
