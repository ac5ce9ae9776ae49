"""Arithmetic on local timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` use the session time zone, so they shift timestamps that fall
in a daylight-saving gap. These helpers return the same result in every time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

MONTH_KEY = "month_key"

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def local_time_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` whole seconds."""
    return expr("INTERVAL '1' SECOND") * count


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def floor_time(timestamp: Column, step_seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``step_seconds`` (one second by default), preserving nulls.

    A tumbling window start needs only integer arithmetic, which is much cheaper than any calendar function.
    Spark allows one such window per ``select`` and drops rows with a null timestamp, hence the ``coalesce``.
    """
    window = F.window(
        coalesce(timestamp, local_time_literal(datetime.min)), f"{step_seconds} seconds"
    )
    return when(timestamp.isNotNull(), window.start)


def month_key(timestamp: Column) -> Column:
    """Return the month of a timestamp or date as a YYYYMM integer."""
    return (F.year(timestamp) * 100 + F.month(timestamp)).alias(MONTH_KEY)


def month_of(value: date) -> int:
    """Return the ``month_key`` of a Python date or datetime."""
    return value.year * 100 + value.month


def add_months(month: int, num_months: int) -> int:
    """Add ``num_months`` to a YYYYMM month key."""
    year, month_index = divmod(month // 100 * 12 + month % 100 - 1 + num_months, 12)
    return year * 100 + month_index + 1


def is_in_or_after_year(timestamp: Column, first_year: int) -> Column:
    """Return whether a timestamp is in ``first_year`` or later, in a form that supports predicate pushdown."""
    return timestamp >= local_time_literal(datetime(first_year, 1, 1))
