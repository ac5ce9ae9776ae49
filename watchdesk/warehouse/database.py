"""The warehouse: a catalog database, its tables, and a quarantine for rejected rows."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from watchdesk.operators.validation import ValidationResult
from watchdesk.runtime import (
    count_rows,
    require_settings,
    run_concurrently,
    scratch_folder,
    create_local_dataframe,
)
from watchdesk.warehouse.folders import Folders
from watchdesk.warehouse.quarantine import Quarantine, UnmaskedRowStore
from watchdesk.warehouse.specs import STAR_TABLES, TableSpec
from watchdesk.warehouse.table import KEY_PROPERTY, Table, quote_sql_literal

_DESCRIBE_SCHEMA = (
    "table_name string, column_name string, column_position int, data_type string, key_position int, "
    "is_partition boolean, table_rows bigint"
)


class DeliveryResult(NamedTuple):
    """The month partitions that a delivery was written to, and its quarantined rows."""

    months: set[int]
    rejected: DataFrame


class Warehouse:
    """Manages the tables of one ``database``, with their files under ``location``.

    The catalog tracks the current data folders, so a warehouse persists across sessions only with
    a persistent metastore.
    """

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        require_settings(database=database, location=location)
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database name has only letters, digits and underscores: {database!r}"
            )
        self.spark = spark
        self.database = database
        self.folders = Folders(spark)
        self.location = self.folders.qualified(location)
        self.quarantine = Quarantine(spark, f"{self.location}/quarantine", self.folders)
        self.staging = UnmaskedRowStore(spark, f"{self.location}/staging", self.folders)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, for one-off runs."""
        location = scratch_folder(spark, "warehouse")
        return cls(spark, location.rpartition("/")[2], location)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in this database."""
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")

    def table(self, spec: TableSpec) -> Table:
        """A table that exists already."""
        return Table(
            self.spark,
            self.database,
            f"{self.location}/{spec.name}",
            spec,
            self.folders,
        )

    def create_table(self, spec: TableSpec) -> Table:
        """Create the database and the table if they do not exist, and return the table."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {quote_sql_literal(self.location)}"
        )
        table = self.table(spec)
        table.create()
        return table

    def create(self) -> None:
        """Create any missing star schema tables. Idempotent, so safe to run on a populated warehouse."""
        for spec in STAR_TABLES:
            self.create_table(spec)

    def declare_views(self) -> None:
        """Create a ``current_<table>`` view per star schema table that hides superseded row versions from SQL."""
        for spec in STAR_TABLES:
            self.table(spec).declare_view()

    def describe(self) -> DataFrame:
        """Return one row of catalog metadata per star schema column, with its table's row count."""
        tables = [self.table(spec) for spec in STAR_TABLES]
        row_counts = count_rows({table: table.read() for table in tables})
        rows = []
        for table in tables:
            key_positions = {
                name: position
                for position, name in enumerate(
                    table.get_property(KEY_PROPERTY).split(","), 1
                )
            }
            # DESCRIBE lists partition columns a second time, in a separate section.
            described_columns = [
                row.col_name
                for row in self.spark.sql(f"DESCRIBE TABLE {table.name}").collect()
            ]
            for position, (name, data_type) in enumerate(table.stored().dtypes, 1):
                rows.append(
                    (
                        table.spec.name,
                        name,
                        position,
                        data_type,
                        key_positions.get(name),
                        described_columns.count(name) > 1,
                        row_counts[table],
                    )
                )
        return create_local_dataframe(self.spark, rows, _DESCRIBE_SCHEMA)

    def deliver(
        self,
        source_table: str,
        validated: ValidationResult,
        write_fn: Callable[[DataFrame], set[int]],
    ) -> DeliveryResult:
        """Write accepted rows with ``write_fn``, a table's write method, and quarantine rejected rows concurrently."""
        actions = [
            partial(write_fn, validated.accepted),
            partial(self.quarantine.add, source_table, validated.rejected),
        ]
        return DeliveryResult(*run_concurrently(self.spark, actions))
