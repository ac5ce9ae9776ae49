"""On-request erasure of a client from the six warehouse tables, quarantine, stored card dumps and streaming tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, size

from watchdesk.functions.keys import (
    OBJECT_ID,
    is_sentinel,
    line_object_id,
    row_object_id,
)
from watchdesk.functions.times import MONTH_KEY
from watchdesk.jobs.load import MAIN_SOURCES
from watchdesk.jobs.maintenance import compute_monthly_metrics
from watchdesk.jobs.reload import list_history_tables
from watchdesk.operators.joins import MembershipFlagger, flag_membership
from watchdesk.runtime import (
    ScratchSpace,
    count_rows,
    run_concurrently,
    create_local_dataframe,
    union_all,
)
from watchdesk.sources import dumps
from watchdesk.streaming.alerts import EventBursts, GroupOutages
from watchdesk.streaming.boards import ObjectStates
from watchdesk.streaming.links import AlarmMatches
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import (
    DIM_OBJECTS,
    FACT_ALARM_EVENTS,
    RAW_ALARMS,
    RAW_EVENTS,
    TableSpec,
)

# Target table for each source whose rows can be quarantined.
QUARANTINE_SOURCE_SPECS = {
    source_table: spec for spec, source_table in MAIN_SOURCES.items()
} | {"event_feed": RAW_EVENTS}

# Streaming tables in which each row belongs to a single object.
STREAMING_OBJECT_SPECS = (
    ObjectStates.spec,
    EventBursts.spec,
    EventBursts.bursts,
    GroupOutages.spec,
)


def erase_client(warehouse: Warehouse, client_id: int) -> DataFrame:
    """Delete a client's object cards and the related events, alarms and links; return row counts before and after.

    Also deletes the client's staged or rejected dump lines, status history periods and streaming table rows, which
    the report does not count. Lines and periods from when the premises belonged to another client are retained, as
    are streaming aggregates over multiple objects and rows landed by streams. Stop the streams first.

    Links are deleted first and cards last, because links are looked up through events and alarms, and those through
    cards. An interrupted erasure can therefore be completed by rerunning it. Folders from earlier runs that may still
    contain the rows are listed in ``warehouse.folders.detached``; the erasure is complete only once they are deleted
    and derived tables are rebuilt.
    """
    before_df = _count_rows_by_store(warehouse, "rows_before")

    def flag_client_cards(cards_df: DataFrame, flag: str) -> DataFrame:
        return cards_df.withColumn(
            flag, (_value(cards_df, "client_id") == lit(client_id)).eqNullSafe(True)
        )

    with ScratchSpace(warehouse.spark) as scratch:

        def find_ids_to_erase(
            spec: TableSpec, mark: MembershipFlagger, id_column: str
        ) -> DataFrame:
            store_dfs = [
                warehouse.table(spec).read(),
                *_read_quarantined_rows(warehouse, spec),
            ]
            flagged_ids_df = union_all(
                mark(df, "doomed").filter("doomed").select(_value(df, id_column))
                for df in store_dfs
            )
            return scratch.keep(flagged_ids_df.distinct(), "erased_ids")

        object_ids_df = find_ids_to_erase(
            DIM_OBJECTS, flag_client_cards, OBJECT_ID
        ).filter(~is_sentinel(col(OBJECT_ID)))
        flag_client_facts = partial(_flag_matching_rows, [object_ids_df])
        link_key_dfs = [
            find_ids_to_erase(RAW_EVENTS, flag_client_facts, "event_id"),
            find_ids_to_erase(RAW_ALARMS, flag_client_facts, "alarm_id"),
        ]

        _delete_concurrently(
            warehouse,
            [FACT_ALARM_EVENTS, AlarmMatches.spec],
            partial(_flag_matching_rows, link_key_dfs),
        )
        _delete_concurrently(
            warehouse,
            [RAW_EVENTS, RAW_ALARMS, *STREAMING_OBJECT_SPECS],
            flag_client_facts,
        )
        for store in (warehouse.staging, warehouse.quarantine):
            store.delete(
                "defobj_dump",
                partial(_flag_client_dump_lines, client_id, object_ids_df),
            )
        for table in list_history_tables(warehouse):
            _delete_flagged_rows(warehouse, table.spec, flag_client_cards)
        _delete_flagged_rows(warehouse, DIM_OBJECTS, flag_client_cards)

    after_df = _count_rows_by_store(warehouse, "rows_after")
    counts_df = union_all([before_df, after_df]).withColumn(
        "client_id", lit(client_id).cast("bigint")
    )
    grouped = counts_df.groupBy("table_name", "store", MONTH_KEY, "client_id")
    count_columns = ["rows_before", "rows_after"]
    return grouped.agg(
        *(F.sum(column).alias(column) for column in count_columns)
    ).fillna(0, count_columns)


def _value(rows: DataFrame, column: str) -> Column:
    """Resolve a warehouse column, deriving it for quarantined rows, which still have the source schema."""
    if column in rows.columns:
        return col(column)
    source_columns = {
        "client_id": "kodorg",
        "event_id": "eventid",
        "alarm_id": "alarmid",
    }
    return (
        row_object_id()
        if column == OBJECT_ID
        else col(source_columns[column]).alias(column)
    )


def _flag_matching_rows(
    lists: list[DataFrame], rows: DataFrame, flag: str
) -> DataFrame:
    """Flag rows that match any of ``lists``, each a single-column DataFrame whose column name is the join key."""
    flagged_df = rows.withColumn(flag, lit(False))
    for keys_df in lists:
        keyed_df = flagged_df.withColumn("_value", _value(rows, *keys_df.columns))
        joined_df = flag_membership(
            keyed_df, keys_df.toDF("_value"), "_value", "_listed"
        )
        flagged_df = joined_df.withColumn(flag, col(flag) | col("_listed")).drop(
            "_value", "_listed"
        )
    return flagged_df


def _flag_client_dump_lines(
    client_id: int, ids: DataFrame, lines: DataFrame, flag: str
) -> DataFrame:
    """Flag dump lines that reference the client, or have no client and start with one of the client's object keys."""
    keyed_df = flag_membership(
        dumps.extract_line_owners(lines).withColumn(OBJECT_ID, line_object_id()),
        ids,
        OBJECT_ID,
        "own_key",
    )
    references_client = exists(
        "clients", lambda client: client == lit(client_id)
    ).eqNullSafe(True)
    return keyed_df.select(
        "line.*",
        (references_client | (col("own_key") & (size("clients") == 0))).alias(flag),
    )


def _read_quarantined_rows(warehouse: Warehouse, spec: TableSpec) -> list[DataFrame]:
    quarantined_dfs = (
        warehouse.quarantine.read(source_table)
        for source_table, target_spec in QUARANTINE_SOURCE_SPECS.items()
        if target_spec == spec
    )
    return [df for df in quarantined_dfs if df is not None]


def _delete_flagged_rows(
    warehouse: Warehouse, spec: TableSpec, mark: MembershipFlagger
) -> None:
    table = warehouse.table(spec)
    table.delete(mark)
    table.release_unused_folders()
    for source_table, target_spec in QUARANTINE_SOURCE_SPECS.items():
        if target_spec == spec:
            warehouse.quarantine.delete(source_table, mark)


def _delete_concurrently(
    warehouse: Warehouse, specs: list[TableSpec], mark: MembershipFlagger
) -> None:
    existing_specs = [spec for spec in specs if warehouse.has_table(spec.name)]
    run_concurrently(
        warehouse.spark,
        [
            partial(_delete_flagged_rows, warehouse, spec, mark)
            for spec in existing_specs
        ],
    )


def _count_rows_by_store(warehouse: Warehouse, count_column: str) -> DataFrame:
    quarantined_by_table = {
        spec.name: _read_quarantined_rows(warehouse, spec) for spec in MAIN_SOURCES
    }
    unioned_by_table = {
        table_name: union_all(dfs)
        for table_name, dfs in quarantined_by_table.items()
        if dfs
    }
    quarantine_counts = (
        [
            (table_name, count)
            for table_name, count in count_rows(unioned_by_table).items()
            if count
        ]
        if unioned_by_table
        else []
    )
    quarantine_counts_df = create_local_dataframe(
        warehouse.spark, quarantine_counts, f"table_name string, {count_column} bigint"
    )
    counts_by_store = {
        "table": compute_monthly_metrics(warehouse, F.count("*").alias(count_column)),
        "quarantine": quarantine_counts_df,
    }
    return union_all(
        counts_df.withColumn("store", lit(store))
        for store, counts_df in counts_by_store.items()
    )
