"""Full load of ten source tables into six masked, typed and partitioned warehouse tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from watchdesk.operators.validation import ValidationResult
from watchdesk.plans.star import SourceStarSchema
from watchdesk.privacy.masking import MaskingFunction, with_standard_masks
from watchdesk.runtime import (
    count_rows,
    require_settings,
    run_concurrently,
    create_local_dataframe,
)
from watchdesk.sources.schemas import Source, require_columns
from watchdesk.warehouse import specs
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import TableSpec

# Main source table for each warehouse table.
MAIN_SOURCES = {
    specs.DIM_OBJECTS: "defobj",
    specs.DIM_EVENT_TYPES: "mess",
    specs.DIM_OUTCOMES: "otvet",
    specs.RAW_EVENTS: "event_data",
    specs.RAW_ALARMS: "alarm",
    specs.FACT_ALARM_EVENTS: "alarm_event",
}
LOOKUP_SOURCES = ("sp_property", "sp_status", "sp_blkhard", "mess_cat")

# Tables are written after the tables they reference; tables in the same stage are written concurrently.
DIMENSIONS = (
    specs.DIM_OBJECTS,
    specs.DIM_EVENT_TYPES,
    specs.DIM_OUTCOMES,
    specs.SIGNAL_TYPES,
)
STAGES = (DIMENSIONS, (specs.RAW_EVENTS, specs.RAW_ALARMS), (specs.FACT_ALARM_EVENTS,))

_SUMMARY_SCHEMA = "table_name string, source_rows bigint, stored_rows bigint, rejected_rows bigint, months bigint"


def load_warehouse(
    source: Source,
    warehouse: Warehouse,
    first_year: int,
    loaded_at: datetime,
    masks: MaskingFunction = with_standard_masks,
) -> DataFrame:
    """Load all six tables, creating missing ones, and return source, stored and rejected row counts per table.

    Rows are upserted by key, so a failed load can be recovered by rerunning it. Errors propagate
    to the caller.
    """
    require_settings(
        source=source, warehouse=warehouse, first_year=first_year, loaded_at=loaded_at
    )
    require_columns(source, [*MAIN_SOURCES.values(), *LOOKUP_SOURCES])
    rejected_by_spec = load_star_schema(
        SourceStarSchema(source, first_year, loaded_at, masks), warehouse
    )

    dfs_to_count = {
        (spec, "rejected"): df
        for spec, df in rejected_by_spec.items()
        if df is not None
    }
    dfs_to_count |= {
        (spec, "stored"): warehouse.table(spec).read() for spec in MAIN_SOURCES
    }
    count_tasks = [
        partial(source.row_counts, MAIN_SOURCES.values()),
        partial(count_rows, dfs_to_count),
    ]
    source_counts, warehouse_counts = run_concurrently(warehouse.spark, count_tasks)

    def build_summary_row(spec: TableSpec) -> tuple:
        row_counts = (
            source_counts[MAIN_SOURCES[spec]],
            warehouse_counts[spec, "stored"],
            warehouse_counts.get((spec, "rejected"), 0),
        )
        return (
            spec.name,
            *row_counts,
            len(warehouse.table(spec).months()) if spec.partition else None,
        )

    return create_local_dataframe(
        warehouse.spark, map(build_summary_row, MAIN_SOURCES), _SUMMARY_SCHEMA
    )


def load_star_schema(
    star: SourceStarSchema, warehouse: Warehouse
) -> dict[TableSpec, DataFrame | None]:
    """Write the six tables stage by stage, and return the quarantined rows for each."""
    warehouse.create()
    rejected_by_spec = {}
    for stage in STAGES:
        load_tasks = [partial(load_table, star, warehouse, spec) for spec in stage]
        rejected_by_spec.update(
            zip(stage, run_concurrently(warehouse.spark, load_tasks), strict=True)
        )
    return rejected_by_spec


def load_table(
    star: SourceStarSchema, warehouse: Warehouse, spec: TableSpec
) -> DataFrame | None:
    """Build and upsert one table; return its quarantined rows, or None if it has no validation rules."""
    table = warehouse.create_table(spec)
    accepted_df, rejected_df = star.build(spec)
    if rejected_df is None:
        table.upsert(accepted_df)
        return None
    return warehouse.deliver(
        MAIN_SOURCES[spec], ValidationResult(accepted_df, rejected_df), table.upsert
    ).rejected
