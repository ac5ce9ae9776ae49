"""Warehouse maintenance: compaction, retention, purges, orphan repair and the daily summary.

Each job rewrites only the monthly partitions it changes.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from watchdesk.functions.aggregates import sum_if
from watchdesk.functions.keys import OBJECT_ID
from watchdesk.functions.times import MONTH_KEY, local_time_literal
from watchdesk.operators.joins import flag_membership
from watchdesk.operators.versions import latest
from watchdesk.runtime import (
    ScratchSpace,
    materialize,
    create_local_dataframe,
    union_all,
)
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import (
    LOADED_AT,
    RAW_ALARMS,
    RAW_EVENTS,
    STAR_TABLES,
    Field,
    TableSpec,
)
from watchdesk.warehouse.table import WRITE_NO, Table

DAILY_SUMMARY = TableSpec(
    "daily_event_summary",
    (
        Field("event_day", "date"),
        Field("mess_low", "smallint"),
        Field("events", "bigint"),
        Field("orphans", "bigint"),
        Field("objects", "bigint"),
    ),
    key=("event_day", "mess_low"),
    month_of="event_day",
)


def compact(table: Table, loaded_after: datetime) -> DataFrame:
    """Remove superseded row versions from a table's files.

    Returns, per month, the stored row counts before and after, the range of the leading key column,
    and the number of remaining rows loaded after ``loaded_after``.
    """
    before_df = _materialize_report(
        table.stored().groupBy(table.month).agg(count("*").alias("rows_before"))
    )
    table.compact()
    key_column = table.spec.key[0]
    grouped_by_month = table.stored().groupBy(table.month)
    after_df = grouped_by_month.agg(
        count("*").alias("rows_after"),
        F.min(key_column).alias(f"min_{key_column}"),
        F.max(key_column).alias(f"max_{key_column}"),
        count_if(col(LOADED_AT) > local_time_literal(loaded_after)).alias(
            "replaced_or_new"
        ),
    )
    return before_df.join(after_df, MONTH_KEY)


def drop_months_before(warehouse: Warehouse, cutoff_month: int) -> DataFrame:
    """Drop event and alarm partitions before ``cutoff_month`` (YYYYMM); return row counts before and after."""
    year, month = divmod(cutoff_month, 100)
    if not (1000 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(
            f"the cutoff must be a month written as YYYYMM, not {cutoff_month}"
        )
    tables = [warehouse.table(RAW_EVENTS), warehouse.table(RAW_ALARMS)]

    def count_rows_by_month(count_column: str) -> DataFrame:
        df = union_all(
            table.read().select(lit(table.spec.name).alias("table_name"), MONTH_KEY)
            for table in tables
        )
        return df.groupBy("table_name", MONTH_KEY).agg(count("*").alias(count_column))

    before_df = _materialize_report(count_rows_by_month("rows_before"))
    for table in tables:
        table.drop_months(
            {
                stored_month
                for stored_month in table.months()
                if stored_month < cutoff_month
            }
        )
    return before_df.join(
        count_rows_by_month("rows_after"), ["table_name", MONTH_KEY], "left"
    ).fillna({"rows_after": 0})


def purge_moved_rows(table: Table) -> set[int]:
    """Keep each key only in the monthly partition of its latest version; return the rewritten months.

    Ties are broken by the later write, then by the later month if rewrites have lost the write order.
    The latest version is never deleted, so an interruption causes no data loss.
    """
    key_columns = list(table.spec.key)
    identity_columns = table.spec.row_identity
    flagged_keys_df = (
        table.stored()
        .groupBy(*key_columns)
        .agg((F.min(MONTH_KEY) < F.max(MONTH_KEY)).alias("moved"))
    )
    with ScratchSpace(table.spark) as scratch:
        # Few keys change partition. Materialize them so Spark knows their size and joins without another table shuffle.
        moved_keys_df = scratch.keep(
            flagged_keys_df.filter("moved").select(*key_columns), "moved_keys"
        )
        versions_df = table.versions().join(moved_keys_df, key_columns, "left_semi")
        latest_df = latest(
            versions_df, key_columns, [*table.spec.version, WRITE_NO, MONTH_KEY]
        )
        stale_df = scratch.keep(
            versions_df.select(*identity_columns).subtract(
                latest_df.select(*identity_columns)
            ),
            "stale_copies",
        )
        return table.delete(
            lambda df, flag: flag_membership(df, stale_df, identity_columns, flag)
        )


def resolve_orphans(warehouse: Warehouse, card_ids_df: DataFrame) -> DataFrame:
    """Set ``has_object_ref`` on stored orphan events whose object id now has a card. The flag is never cleared."""
    table = warehouse.table(RAW_EVENTS)
    known_ids_df = materialize(card_ids_df.select(OBJECT_ID).distinct(), "card_ids")
    is_orphan = ~col("has_object_ref")

    # Events that already have a card are grouped into one row per month, with a null object id.
    event_counts_df = (
        table.read()
        .groupBy(MONTH_KEY, when(is_orphan, col(OBJECT_ID)).alias(OBJECT_ID))
        .count()
    )
    grouped_by_month = flag_membership(
        event_counts_df, known_ids_df, OBJECT_ID, "adopted"
    ).groupBy(MONTH_KEY)
    before_df = _materialize_report(
        grouped_by_month.agg(
            sum_if(col(OBJECT_ID).isNotNull(), "count").alias("orphans_before"),
            count_if("adopted").alias("adopted_objects"),
        )
    )

    if affected_months := [
        row[MONTH_KEY] for row in before_df.collect() if row.adopted_objects
    ]:
        events_df = flag_membership(
            table.read(affected_months), known_ids_df, OBJECT_ID, "has_card"
        )
        table.replace(
            events_df.withColumn("has_object_ref", ~is_orphan | col("has_card")).drop(
                "has_card"
            )
        )

    after_df = (
        table.read()
        .groupBy(MONTH_KEY)
        .agg(count("*").alias("events"), count_if(is_orphan).alias("orphans_after"))
    )
    report_df = before_df.join(after_df, MONTH_KEY)
    return report_df.select(
        MONTH_KEY, "events", "orphans_before", "orphans_after", "adopted_objects"
    )


def refresh_daily_summary(
    warehouse: Warehouse, months: Collection[int] | None = None
) -> DataFrame:
    """Recompute event, orphan and object counts per day and event type for the given months (all by default).

    Distinct object counts cannot be updated incrementally, so each month is fully recomputed and
    overwritten. Months that no longer have events are dropped. Returns the full stored summary.
    """
    summary_table = warehouse.create_table(DAILY_SUMMARY)
    event_table = warehouse.table(RAW_EVENTS)
    daily_counts_df = (
        event_table.read(months)
        .groupBy(col("dttm").cast("date").alias("event_day"), "mess_low")
        .agg(
            count("*").alias("events"),
            count_if(~col("has_object_ref")).alias("orphans"),
            count_distinct(OBJECT_ID).alias("objects"),
        )
    )
    summary_table.replace(daily_counts_df)
    summary_table.drop_months(summary_table.months() - event_table.months())
    return summary_table.read().drop(MONTH_KEY)


def build_version_report(warehouse: Warehouse) -> DataFrame:
    """Report the row count, duplicate key count, and earliest and latest load times of each table's current rows.

    Latest load times that differ between tables indicate an interrupted load. A key is duplicated when its row
    has moved to another monthly partition.
    """

    def compute_table_metrics(spec: TableSpec) -> DataFrame:
        grouped_by_key = warehouse.table(spec).read().groupBy(*spec.key)
        key_metrics_df = grouped_by_key.agg(
            count("*").alias("rows"),
            F.min(LOADED_AT).alias("old"),
            F.max(LOADED_AT).alias("new"),
        )
        return key_metrics_df.agg(
            lit(spec.name).alias("table_name"),
            coalesce(F.sum("rows"), lit(0)).alias("stored_rows"),
            count_if(col("rows") > 1).alias("repeated_keys"),
            F.min("old").alias("oldest_load"),
            F.max("new").alias("newest_load"),
        )

    return union_all(map(compute_table_metrics, STAR_TABLES))


def build_view_report(warehouse: Warehouse) -> DataFrame:
    """Count stored row versions and those visible in the table's view, per table, month and load time."""

    def union_stored_and_view_rows(table: Table) -> DataFrame:
        dfs = {False: table.stored(), True: warehouse.spark.table(table.view_name)}
        table_name = lit(table.spec.name).alias("table_name")
        columns = [*table.spec.partition, LOADED_AT]
        return union_all(
            df.select(table_name, *columns, lit(is_view).alias("shown"))
            for is_view, df in dfs.items()
        )

    versions_df = union_all(
        union_stored_and_view_rows(warehouse.table(spec)) for spec in STAR_TABLES
    )
    grouped = versions_df.groupBy("table_name", MONTH_KEY, LOADED_AT)
    return grouped.agg(
        count_if(~col("shown")).alias("stored_versions"),
        count_if("shown").alias("current_rows"),
    )


def compute_monthly_metrics(warehouse: Warehouse, *metrics: Column) -> DataFrame:
    """Aggregate the current rows by ``table_name`` and month. The month is null for unpartitioned tables."""
    df = union_all(
        warehouse.table(spec)
        .read()
        .select(lit(spec.name).alias("table_name"), *spec.partition, LOADED_AT)
        for spec in STAR_TABLES
    )
    return _materialize_report(df.groupBy("table_name", MONTH_KEY).agg(*metrics))


def _materialize_report(report_df: DataFrame) -> DataFrame:
    """Collect a per-month report into a local DataFrame before the underlying files change."""
    return create_local_dataframe(
        report_df.sparkSession, report_df.collect(), report_df.schema
    )
