"""Pseudonymized copies of the source tables, with the raw key (radio group and cell) replaced by a hash."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from watchdesk.functions.keys import OBJECT_ID, row_object_id
from watchdesk.runtime import require_settings, run_concurrently, union_all
from watchdesk.sources.schemas import Source

# Tables that contain object keys, mapped to their row count column names in reports.
KEYED_TABLES = {
    "defobj": "card_rows",
    "event_data": "event_rows",
    "alarm": "alarm_rows",
}

SALTED_ID = "new_object_id"
SALTED_ID_DIGITS = 16


def pseudonymize(source: Source, output_dir: str) -> DataFrame:
    """Copy the three tables keyed by ``object_id_anon``; return row and raw key counts per table and id."""
    _copy_with_key(source, output_dir, row_object_id())
    key_counts_df = (
        _union_source_keys(source).groupBy("source_table", "grp", "mdm").count()
    )
    return key_counts_df.groupBy("source_table", row_object_id()).agg(
        F.sum("count").alias("row_count"), count("*").alias("raw_keys")
    )


def rekey(
    source: Source, output_dir: str, salt: str, digits: int = SALTED_ID_DIGITS
) -> DataFrame:
    """Copy the three tables with longer, salted ids; return the new-to-old id mapping with row counts.

    An unsalted eight-digit hash of two small numbers can be brute-forced, and collisions start at
    around ten thousand objects. The salt is never written to the output.
    """
    require_settings(salt=salt)
    salted_id = row_object_id(digits, salt).alias(SALTED_ID)
    _copy_with_key(source, output_dir, salted_id)
    id_mapping_df = count_rows_per_key(source).select("*", salted_id, row_object_id())
    return id_mapping_df.groupBy(SALTED_ID, OBJECT_ID).agg(
        *(F.sum(column).alias(column) for column in KEYED_TABLES.values())
    )


def count_rows_per_key(source: Source) -> DataFrame:
    """Count rows per ``(grp, mdm)`` in each of the three tables, so that each key is hashed only once."""
    counts = (
        count_if(col("source_table") == table).alias(column)
        for table, column in KEYED_TABLES.items()
    )
    return _union_source_keys(source).groupBy("grp", "mdm").agg(*counts)


def _union_source_keys(source: Source) -> DataFrame:
    return union_all(
        source.table(table).select(lit(table).alias("source_table"), "grp", "mdm")
        for table in KEYED_TABLES
    )


def _copy_with_key(source: Source, output_dir: str, key: Column) -> None:
    """Write each rekeyed table to ``<output_dir>/<table>.parquet``, failing if the path already exists."""
    require_settings(output_dir=output_dir)

    def copy_table(table: str) -> None:
        df = source.table(table)
        columns = [
            key if column == "grp" else column
            for column in df.columns
            if column != "mdm"
        ]
        df.select(*columns).write.parquet(f"{output_dir}/{table}.parquet")

    run_concurrently(
        source.spark, [partial(copy_table, table) for table in KEYED_TABLES]
    )
