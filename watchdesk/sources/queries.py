"""Queries on the raw source data in a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchdesk.sources import dumps
from watchdesk.sources.files import ParquetSource


def coerce_dump_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast the numeric and date fields of well-formed dump lines to warehouse types. Invalid values become null."""
    lines = dumps.parse_well_formed_lines(
        ParquetSource(spark, source_dir).table("defobj_dump")
    )
    return dumps.with_typed_fields(lines).drop("dumped_at", *dumps.FIELDS)
