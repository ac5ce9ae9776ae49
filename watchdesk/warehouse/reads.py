"""Table reads that use partition pruning and data skipping."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from watchdesk.functions.times import local_time_literal, month_of
from watchdesk.operators.versions import latest
from watchdesk.runtime import materialize
from watchdesk.warehouse.table import Table


def read_period(table: Table, start: datetime, end: datetime) -> DataFrame:
    """Return rows from ``start`` (inclusive) to ``end`` (exclusive), scanning only the matching month partitions."""
    first_month = month_of(start)
    last_month = month_of(end - timedelta.resolution)
    timestamp = col(table.spec.month_of)
    df = table.read(
        [month for month in table.months() if first_month <= month <= last_month]
    )
    return df.filter(
        (timestamp >= local_time_literal(start)) & (timestamp < local_time_literal(end))
    )


def fetch_by_id(table: Table, ids: DataFrame) -> DataFrame:
    """Return one row per distinct id in ``ids``, with an ``is_found`` flag and the latest stored row, if any.

    Files are sorted by id, so those outside the requested range are skipped. The table is first filtered
    with a semi join, which avoids shuffling it as long as the id list is small enough to broadcast.
    """
    (key,) = table.spec.key
    requested_ids = materialize(ids.select(key).dropna().distinct(), "wanted_ids")
    min_id, max_id = requested_ids.agg(F.min(key), F.max(key)).first()
    matched_df = (
        table.read()
        .filter(col(key).between(min_id, max_id))
        .join(requested_ids, key, "left_semi")
    )
    latest_df = latest(
        matched_df, [key], [*table.spec.version, *table.spec.partition]
    ).withColumn("is_found", lit(True))
    return requested_ids.join(latest_df, key, "left").withColumn(
        "is_found", col("is_found").isNotNull()
    )
