"""Declared schemas of the source tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchdesk.runtime import run_concurrently

_EVENT_SCHEMA = (
    "eventid bigint, dttm timestamp_ntz, grp bigint, mdm bigint, messlow bigint"
)

SCHEMAS = {
    # Master records ("cards") of monitored premises ("objects"), keyed by radio group and cell.
    "defobj": (
        "grp bigint, mdm bigint, naimobj string, adrobj string, kodorg bigint, kateg bigint, tipobj string, "
        "guard bigint, blkhardware string, created date, datazakl date, ndog string"
    ),
    # Object categories, guard statuses and hardware models.
    "sp_property": "kod bigint, property string",
    "sp_status": "kod bigint, status string",
    "sp_blkhard": "blkhardware string, descr string",
    # Event types, their categories, and alarm outcomes.
    "mess": "messlow bigint, alarmmess string, category bigint, isalarm string",
    "mess_cat": "id bigint, name string",
    "otvet": "kod bigint, otvet string",
    # Events sent by objects, alarms handled by the monitoring desk, and the bridge table linking them.
    "event_data": _EVENT_SCHEMA,
    "alarm": (
        "alarmid bigint, grp bigint, mdm bigint, created timestamp_ntz, processed timestamp_ntz, "
        "sent timestamp_ntz, arrived timestamp_ntz, result bigint"
    ),
    "alarm_event": "eventid bigint, alarmid bigint",
    # Later extracts from the live system: overlapping nightly event extracts and text dumps of the card table.
    "event_feed": f"{_EVENT_SCHEMA}, extracted_at timestamp_ntz",
    "defobj_dump": "line_id bigint, dumped_at timestamp_ntz, charset string, raw_line binary",
}


class Source(Protocol):
    """Interface for reading the source tables with their declared schemas."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Read one of the tables declared in ``SCHEMAS``."""

    def found_columns(self, name: str) -> list[str]:
        """Return the table's actual column names."""

    def row_counts(self, names: Collection[str]) -> dict[str, int]:
        """Return the row count of each table without fetching its rows."""


def require_columns(source: Source, tables: Sequence[str]) -> None:
    """Raise if a table is missing or lacks a declared column, which a Parquet scan would silently read as nulls."""
    actual_columns = run_concurrently(
        source.spark, [partial(source.found_columns, name) for name in tables]
    )
    missing = [
        f"{name}.{column}"
        for name, columns in zip(tables, actual_columns, strict=True)
        for column in StructType.fromDDL(SCHEMAS[name]).names
        if column not in map(str.lower, columns)
    ]
    if missing:
        raise ValueError(f"the source lacks the columns {', '.join(missing)}")
