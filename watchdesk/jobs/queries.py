"""Entry points that run each warehouse job from a directory of Parquet extracts into a new scratch warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct

from watchdesk.jobs import erasure, incremental, load, maintenance, publish, reload
from watchdesk.plans import facts
from watchdesk.plans.facts import ARCHIVE_END, FIRST_YEAR
from watchdesk.plans.star import SourceStarSchema
from watchdesk.runtime import run_concurrently
from watchdesk.sources import dumps
from watchdesk.sources.files import ParquetSource
from watchdesk.warehouse import reads, specs
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import LOADED_AT, RAW_ALARMS, RAW_EVENTS, TableSpec

SECOND_LOAD_TIME = datetime(2020, 1, 2)
FEED_END = datetime(2020, 4, 2)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full load, and report source, stored and rejected row counts and the partition count per table."""
    return load.load_warehouse(
        ParquetSource(spark, source_dir),
        Warehouse.in_scratch(spark),
        FIRST_YEAR,
        ARCHIVE_END,
    )


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the tables, load the outcomes, rerun table creation, and describe the resulting catalog."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.create()
    load.load_table(
        SourceStarSchema(ParquetSource(spark, source_dir)),
        warehouse,
        specs.DIM_OUTCOMES,
    )
    warehouse.create()
    return warehouse.describe()


def build_dim_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the object dimension with hashed keys, lookup names, and masked names and addresses."""
    return _load_and_read_table(spark, source_dir, specs.DIM_OBJECTS)


def build_dim_event_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the event types with their category names and a boolean alarm flag."""
    return _load_and_read_table(spark, source_dir, specs.DIM_EVENT_TYPES)


def build_dim_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the alarm outcome codes with their descriptions."""
    return _load_and_read_table(spark, source_dir, specs.DIM_OUTCOMES)


def build_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the events partitioned by month, with hashed keys and orphans flagged."""
    return _load_and_read_table(spark, source_dir, RAW_EVENTS)


def build_raw_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the alarms partitioned by month, with hashed keys and their four lifecycle timestamps."""
    return _load_and_read_table(spark, source_dir, RAW_ALARMS)


def build_fact_alarm_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the links between events and alarms, starting from the first loaded alarm."""
    return _load_and_read_table(spark, source_dir, specs.FACT_ALARM_EVENTS)


def load_events_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archive, then append and return feed events above the watermark (the maximum stored id)."""
    source, warehouse = _load_tables(spark, source_dir, RAW_EVENTS)
    return incremental.load_new_events(source, warehouse, FIRST_YEAR, FEED_END)


def reload_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archive, upsert the nightly extracts, and return the event table."""
    source, warehouse = _load_tables(spark, source_dir, RAW_EVENTS)
    reload.upsert_event_feed(source, warehouse, FIRST_YEAR)
    return warehouse.table(RAW_EVENTS).read()


def ingest_legacy_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the card dumps, and return every line with its status and, for valid lines, the parsed fields."""
    accepted_df, rejected_df = reload.ingest_dumps(
        ParquetSource(spark, source_dir), Warehouse.in_scratch(spark)
    )
    lines_df = accepted_df.withColumn("line_status", lit(dumps.OK)).unionByName(
        rejected_df, allowMissingColumns=True
    )
    return lines_df.select("line_id", "dumped_at", "line_status", *dumps.FIELDS)


def reload_dim_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the object cards, upsert the monthly dumps, and return the object dimension."""
    source, warehouse = _load_tables(spark, source_dir, specs.DIM_OBJECTS)
    reload.upsert_card_dumps(source, warehouse)
    return warehouse.table(specs.DIM_OBJECTS).read()


def object_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the validity periods of each object's status, hardware and client from the dumps (SCD Type 2)."""
    return reload.write_status_history(
        ParquetSource(spark, source_dir), Warehouse.in_scratch(spark)
    )


def refresh_orphan_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archive, resolve its orphan events against the card dumps, and report counts per month."""
    source, warehouse = _load_tables(spark, source_dir, RAW_EVENTS)
    return maintenance.resolve_orphans(warehouse, reload.read_valid_dump_cards(source))


def refresh_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the archive by day and event type, upsert the extracts, and refresh the affected months."""
    source, warehouse = _load_tables(spark, source_dir, RAW_EVENTS)
    maintenance.refresh_daily_summary(warehouse)
    return maintenance.refresh_daily_summary(
        warehouse, reload.upsert_event_feed(source, warehouse, FIRST_YEAR)
    )


def compact_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archive, append every extracted version, compact the table, and report metrics per month."""
    source, warehouse = _load_tables(spark, source_dir, RAW_EVENTS)
    reload.append_event_feed(source, warehouse, FIRST_YEAR)
    return maintenance.compact(warehouse.table(RAW_EVENTS), loaded_after=ARCHIVE_END)


def purge_moved_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archive and extracts, delete stale versions of events that changed partition, and return the table."""
    source, warehouse = _load_tables(spark, source_dir, RAW_EVENTS)
    reload.append_event_feed(source, warehouse, FIRST_YEAR)
    maintenance.purge_moved_rows(warehouse.table(RAW_EVENTS))
    return warehouse.table(RAW_EVENTS).read()


def erase_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full load, erase the client with the most object cards, and report row counts before and after."""
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    load.load_star_schema(SourceStarSchema(source), warehouse)
    card_counts_df = (
        source.table("defobj").dropna(subset="kodorg").groupBy("kodorg").count()
    )
    (largest_client_id,) = card_counts_df.agg(
        min_by("kodorg", struct(-col("count"), "kodorg"))
    ).first()
    return erasure.erase_client(warehouse, largest_client_id)


def drop_expired_months(
    spark: SparkSession, source_dir: str, cutoff_month: int = 201801
) -> DataFrame:
    """Load events and alarms, drop the partitions before the cutoff, and report row counts before and after."""
    _, warehouse = _load_tables(spark, source_dir, RAW_EVENTS, RAW_ALARMS)
    return maintenance.drop_months_before(warehouse, cutoff_month)


def scan_month_range(
    spark: SparkSession,
    source_dir: str,
    start: datetime = datetime(2018, 11, 15, 12),
    end: datetime = datetime(2019, 2, 10),
) -> DataFrame:
    """Load the events, and read a time range using partition pruning."""
    _, warehouse = _load_tables(spark, source_dir, RAW_EVENTS)
    return reads.read_period(warehouse.table(RAW_EVENTS), start, end).drop(LOADED_AT)


def lookup_events_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the events, and look up by id those linked to alarms for which a crew was dispatched."""
    source, warehouse = _load_tables(spark, source_dir, RAW_EVENTS)
    dispatched_alarms_df = source.table("alarm").filter(col("sent").isNotNull())
    lookup_keys_df = facts.select_link_keys(
        source.table("alarm_event").join(dispatched_alarms_df, "alarmid", "left_semi")
    )
    result_df = reads.fetch_by_id(warehouse.table(RAW_EVENTS), lookup_keys_df)
    return result_df.select(
        "event_id", "is_found", "object_id_anon", "dttm", "mess_low", "has_object_ref"
    )


def publish_dashboard_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the load for two consecutive days, then publish the dashboard reports, which count each fact once."""
    warehouse = Warehouse.in_scratch(spark)
    for loaded_at in (ARCHIVE_END, SECOND_LOAD_TIME):
        load.load_star_schema(
            SourceStarSchema(ParquetSource(spark, source_dir), FIRST_YEAR, loaded_at),
            warehouse,
        )
    return publish.publish_dashboards(warehouse)


def _load_tables(
    spark: SparkSession, source_dir: str, *table_specs: TableSpec
) -> tuple[ParquetSource, Warehouse]:
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    run_concurrently(
        spark,
        [
            partial(load.load_table, SourceStarSchema(source), warehouse, spec)
            for spec in table_specs
        ],
    )
    return source, warehouse


def _load_and_read_table(
    spark: SparkSession, source_dir: str, spec: TableSpec
) -> DataFrame:
    _, warehouse = _load_tables(spark, source_dir, spec)
    return warehouse.table(spec).read()
