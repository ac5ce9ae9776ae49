"""Read and write a single keyed table using Spark writes and catalog DDL.

Data files are immutable. A rewrite goes to a new folder and then updates each month's partition location,
so an interrupted job leaves every partition complete, in either its old or its new state.
Appends are also staged in a new folder; their files are then moved into the target partitions and prefixed
with a write sequence number. Version ties are resolved in favour of the later write, even after the files
have been copied or restored. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
)

from watchdesk.functions.aggregates import id_range, collect_ids_in_range
from watchdesk.functions.times import MONTH_KEY
from watchdesk.operators.joins import MembershipFlagger
from watchdesk.operators.versions import latest
from watchdesk.runtime import union_all
from watchdesk.warehouse.folders import Folders
from watchdesk.warehouse.specs import TableSpec

# Sentinel month for unpartitioned tables. Bucket partitions are handled the same way as months.
WHOLE_TABLE = 0

# IDs that differ only in this many low bits are co-located, so that lookups can skip other files.
ID_BLOCK_BITS = 24

# IDs and timestamps increase within a file, so they benefit from Parquet v2 delta encoding.
FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

KEY_PROPERTY = "key"
UNMERGED_PROPERTY = "unmerged_months"
WRITES_PROPERTY = "additions"

WRITE_NO = "_write_no"
# A partition's base files have no write sequence number, so they sort before appended files.
_WRITE_NO_SQL = "regexp_extract(_metadata.file_name, '^added-([0-9]+)-')"


def quote_sql_literal(value: object) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """A catalog table that resolves each key to its latest version. Writes return the affected months."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        spec: TableSpec,
        folder_manager: Folders,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"`{database}`.`{spec.name}`"
        self.view_name = f"`{database}`.`current_{spec.name}`"
        self._partition = spec.partition[0] if spec.partition else MONTH_KEY
        self._location = location
        self._folders = folder_manager

    def create(self) -> None:
        """Create the table if it does not exist. An existing table is left unchanged."""
        columns = [field.ddl() for field in self.spec.fields] + [
            f"{name} int" for name in self.spec.partition
        ]
        partition_clause = (
            f"PARTITIONED BY ({self._partition})" if self.spec.partition else ""
        )
        location = self._location if self.spec.partition else f"{self._location}/empty"
        self._folders.make(location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(columns)}) USING parquet {partition_clause} "
            f"LOCATION {quote_sql_literal(location)} TBLPROPERTIES ('watchdesk.{KEY_PROPERTY}' = '{','.join(self.spec.key)}')"
        )

    def declare_view(self) -> None:
        """Create a SQL view equivalent to ``read``. Month and key predicates are still pushed down to the scan."""
        columns = ", ".join(f"`{name}`" for name in self.spec.columns)
        order_by = ", ".join(
            f"{sort_expr} DESC" for sort_expr in (*self.spec.version, _WRITE_NO_SQL)
        )
        rank = f"row_number() OVER (PARTITION BY {', '.join(self.spec.row_identity)} ORDER BY {order_by})"
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.view_name} AS "
            f"SELECT {columns} FROM (SELECT *, {rank} AS version_rank FROM {self.name}) WHERE version_rank = 1"
        )

    @property
    def month(self) -> Column:
        """The partition column, or a ``WHOLE_TABLE`` literal if the table is unpartitioned."""
        return (
            col(self._partition)
            if self.spec.partition
            else lit(WHOLE_TABLE).alias(MONTH_KEY)
        )

    def months(self) -> set[int]:
        """Return the existing months from catalog metadata, without scanning data."""
        if not self.spec.partition:
            return {WHOLE_TABLE} if self.stored().inputFiles() else set()
        return {
            _parse_partition_month(row.partition)
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def months_in(self, df: DataFrame) -> set[int]:
        """Return the distinct months in ``df`` according to this table's partitioning."""
        return {month for (month,) in df.select(self.month).distinct().collect()}

    def unmerged_months(self) -> set[int]:
        """Return the months that may contain multiple versions of a key."""
        return {
            int(month) for month in (self.get_property(UNMERGED_PROPERTY) or "").split()
        }

    def stored(self, months: Collection[int] | None = None) -> DataFrame:
        """Return all stored rows, including superseded versions, optionally filtered by month."""
        df = self.spark.table(self.name)
        return df if months is None else df.filter(self.month.isin(*months))

    def versions(self, months: Collection[int] | None = None) -> DataFrame:
        """Return ``stored`` with a ``WRITE_NO`` column that orders the appends since each month's last rewrite."""
        return self.stored(months).withColumn(WRITE_NO, expr(_WRITE_NO_SQL))

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Return the latest version of each key. Only unmerged months are shuffled; the rest are just scanned."""
        unmerged = self.unmerged_months()
        if months is not None:
            unmerged &= set(months)
        if not unmerged:
            return self.stored(months)
        latest_df = latest(
            self.versions(unmerged),
            self.spec.row_identity,
            [*self.spec.version, WRITE_NO],
        ).drop(WRITE_NO)
        return (
            self.stored(months)
            .filter(~self.month.isin(*unmerged))
            .unionByName(latest_df)
        )

    def insert(self, df: DataFrame) -> set[int]:
        """Insert rows without modifying existing files. Keys must be new and unique."""
        staging_dir, affected_months = self._write(
            self._clustered(self.spec.conform(df))
        )
        return self._add(staging_dir, affected_months, unmerged=set())

    def append_distinct(self, df: DataFrame) -> set[int]:
        """Append rows with unique keys, marking a month as unmerged only if it already contains one of the keys."""
        staging_dir, affected_months = self._write(
            self._clustered(self.spec.conform(df))
        )
        overlapping_months = affected_months & self.months()
        if overlapping_months:
            staged_df = self._written(staging_dir, overlapping_months)
            key = col(self.spec.key[0])
            candidates_df = self.stored(overlapping_months).filter(
                key.between(*staged_df.agg(F.min(key), F.max(key)).first())
            )
            overlapping_months = self.months_in(
                candidates_df.join(staged_df, self.spec.row_identity, "left_semi")
            )
        return self._add(staging_dir, affected_months, unmerged=overlapping_months)

    def append(self, df: DataFrame) -> set[int]:
        """Append versions of any keys without scanning existing data; ``read`` and ``compact`` deduplicate them."""
        staging_dir, affected_months = self._write(
            self._clustered(self.spec.conform(df))
        )
        return self._add(staging_dir, affected_months, unmerged=affected_months)

    def upsert(self, df: DataFrame) -> set[int]:
        """Upsert rows into their month partitions. The input must have one row per key.

        The greater ``loaded_at`` wins, and the incoming row wins ties. If every stored row in a month is superseded,
        as in a full reload, the partition is pointed at the staged files to avoid a second write.
        """
        staging_dir, affected_months = self._write(
            self._clustered(self.spec.conform(df))
        )
        months_to_merge = affected_months & self.months()
        months_to_merge -= self._superseded(staging_dir, months_to_merge)
        self._switch(staging_dir, affected_months - months_to_merge)
        if months_to_merge:
            staged_df = self._written(staging_dir, months_to_merge)
            tagged_dfs = (
                side_df.withColumn("_side", lit(priority))
                for priority, side_df in enumerate(
                    [self.read(months_to_merge), staged_df]
                )
            )
            # Each key has at most two rows, so one shuffle handles both file layout and deduplication.
            partitioned_df = union_all(tagged_dfs).repartitionByRange(
                *self.spec.row_identity
            )
            merged_df = latest(
                partitioned_df, self.spec.row_identity, [*self.spec.version, "_side"]
            )
            self._switch(*self._write(merged_df.drop("_side")))
            self._folders.release(
                self._month_folder(staging_dir, month) for month in months_to_merge
            )
        return affected_months

    def replace(self, df: DataFrame) -> set[int]:
        """Overwrite the month partitions present in ``df``. The input must have one row per key."""
        return self._switch(*self._write(self._clustered(self.spec.conform(df))))

    def rewrite(self, months: Collection[int], df: DataFrame) -> None:
        """Overwrite partitions with ``replace``, then drop any of ``months`` that have no rows in ``df``."""
        written_months = self.replace(df)
        self.drop_months(self.months().intersection(months) - written_months)

    def delete(self, flag_rows: MembershipFlagger) -> set[int]:
        """Delete the rows flagged by ``flag_rows``.

        Only months containing a flagged row are rewritten. Their superseded versions are also removed, so that
        an older version of a deleted row cannot reappear.
        """
        months = self.months_in(flag_rows(self.stored(), "_doomed").filter("_doomed"))
        if months:
            self.rewrite(
                months,
                flag_rows(self.read(months), "_doomed")
                .filter("NOT _doomed")
                .select(*self.spec.columns),
            )
        return months

    def release_unused_folders(self) -> None:
        """Release orphaned folders left by interrupted jobs and earlier runs."""
        write_dirs = [
            f"{self._location}/{name}"
            for name in self._folders.children(self._location)
            if name != "empty"
        ]
        partition_dirs = {
            self._month_folder(folder, month)
            for folder in write_dirs
            for month in self._months_under(folder)
        }
        active_dirs = self._folders.behind(self.stored())
        if not active_dirs <= partition_dirs:
            raise ValueError(f"{self.name} has files outside {self._location}")
        self._folders.release(partition_dirs - active_dirs)

    def compact(self) -> set[int]:
        """Rewrite the unmerged months without their superseded versions."""
        unmerged = self.unmerged_months()
        return self.replace(self.read(unmerged)) if unmerged else set()

    def drop_months(self, months: Collection[int]) -> None:
        """Drop partitions from a month-partitioned table without reading or rewriting any rows."""
        if not months:
            return
        obsolete_dirs = self._folders.behind(self.stored(months))
        partitions = ", ".join(
            f"PARTITION ({self._partition} = {month})" for month in sorted(months)
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partitions}")
        self._mark_merged(months)
        self._folders.release(obsolete_dirs)

    def get_property(self, name: str) -> str | None:
        """Return the ``watchdesk.<name>`` table property, or ``None`` if it is unset or empty."""
        return (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                f"watchdesk.{name}"
            )
            or None
        )

    def set_property(self, name: str, value: object | None) -> None:
        """Set the ``watchdesk.<name>`` table property, or clear it by passing ``None``.

        Spark redacts properties that look sensitive, so the name must not contain ``url``, ``token`` or similar.
        """
        literal = quote_sql_literal("" if value is None else value)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('watchdesk.{name}' = {literal})"
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Repartition rows to produce well-sized files clustered by key.

        Range partitioning evaluates its input twice, once for sampling. The large, month-partitioned tables
        are therefore rebalanced by month and ID block: Spark splits skewed partitions, whether caused by
        a hot month or a heavily duplicated key, and coalesces small ones.
        """
        if not self.spec.partition:
            return df.repartitionByRange(*self.spec.key) if self.spec.key else df
        if self.spec.key and dict(df.dtypes)[self.spec.key[0]] == "bigint":
            with_block_df = df.withColumn(
                "_block", shiftright(self.spec.key[0], ID_BLOCK_BITS)
            )
            return with_block_df.hint("rebalance", self._partition, "_block").drop(
                "_block"
            )
        return df.hint("rebalance", self._partition)

    def _superseded(self, staging_dir: str, months: set[int]) -> set[int]:
        """Return the months whose staged data covers every stored ID, with no older versions or duplicate IDs.

        Only IDs are shuffled, grouped by range, and only for months with at least as many staged rows as stored rows.
        """
        if not months or [
            field.type for field in self.spec.fields if field.name in self.spec.key
        ] != ["bigint"]:
            return set()
        dfs_by_sign = {-1: self.stored(months), 1: self._written(staging_dir, months)}
        signed_df = union_all(
            df.select(self.month, lit(sign).alias("sign"))
            for sign, df in dfs_by_sign.items()
        )
        months = {
            month
            for month, count_diff in signed_df.groupBy(self._partition)
            .sum("sign")
            .collect()
            if count_diff >= 0
        }
        if not months:
            return months

        (key,) = self.spec.key
        version = col(*self.spec.version) if self.spec.version else lit(0)
        stored_groups = self.stored(months).groupBy(id_range(key), self.month)
        staged_groups = self._written(staging_dir, months).groupBy(
            id_range(key), self.month
        )
        ids = collect_ids_in_range(key)
        stored_stats_df = stored_groups.agg(
            ids.alias("old_ids"), F.max(version).alias("old_version")
        )
        staged_stats_df = staged_groups.agg(
            ids.alias("new_ids"),
            F.min(version).alias("new_version"),
            count("*").alias("new_rows"),
        )
        has_unique_ids = array_size("new_ids") == col("new_rows")
        covers_stored_ids = array_size(array_except("old_ids", "new_ids")) == 0
        supersedes_stored = col("old_ids").isNull() | (
            covers_stored_ids & (col("new_version") >= col("old_version"))
        )
        ranges_df = stored_stats_df.join(
            staged_stats_df, ["id_range", self._partition], "full"
        )
        return months - self.months_in(
            ranges_df.filter(~coalesce(has_unique_ids & supersedes_stored, lit(False)))
        )

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.spec.row_identity) if self.spec.key else df

    def _add(
        self, staging_dir: str, affected_months: set[int], unmerged: set[int]
    ) -> set[int]:
        """Append the staged files to the table."""
        if unmerged:
            # Mark months as unmerged first: a later failure costs readers a shuffle but never exposes duplicates.
            self._set_unmerged(self.unmerged_months() | unmerged)
        if not (stored_months := self.months()):
            return self._switch(staging_dir, affected_months)

        write_no = int(self.get_property(WRITES_PROPERTY) or 0) + 1
        self.set_property(WRITES_PROPERTY, write_no)
        active_dirs = self._folders.behind(self.stored(affected_months & stored_months))
        dirs_by_month = {
            _parse_partition_month(path) if self.spec.partition else WHOLE_TABLE: path
            for path in active_dirs
        }
        try:
            for month in affected_months:
                source_dir = self._month_folder(staging_dir, month)
                self._folders.move_files(
                    source_dir,
                    dirs_by_month.get(month, source_dir),
                    f"added-{write_no:010}-",
                )
        finally:
            self.spark.catalog.refreshTable(self.name)
        if not self._switch(staging_dir, affected_months - dirs_by_month.keys()):
            self._folders.release([staging_dir])
        elif dirs_by_month:
            self._folders.release(
                self._month_folder(staging_dir, month) for month in dirs_by_month
            )
        return affected_months

    def _write(self, df: DataFrame) -> tuple[str, set[int]]:
        """Write rows to a new staging folder not yet visible to readers; return its path and the months written."""
        staging_dir = self._folders.fresh(self._location)
        self._in_key_order(df).write.options(**FILE_OPTIONS).partitionBy(
            *self.spec.partition
        ).parquet(staging_dir)
        return staging_dir, self._months_under(staging_dir)

    def _months_under(self, folder: str) -> set[int]:
        if not self.spec.partition:
            return {WHOLE_TABLE}
        return {
            _parse_partition_month(name)
            for name in self._folders.children(folder)
            if name.startswith(self._partition)
        }

    def _written(self, staging_dir: str, months: set[int]) -> DataFrame:
        return (
            self.spark.read.schema(self.stored().schema)
            .parquet(staging_dir)
            .filter(self.month.isin(*months))
        )

    def _switch(self, staging_dir: str, months: set[int]) -> set[int]:
        """Point the given months' partition locations at the staged data and release their previous folders."""
        if not months:
            return months
        replaced_months = months & self.months()
        obsolete_dirs = (
            self._folders.behind(self.stored(replaced_months))
            if replaced_months
            else set()
        )

        def build_partition_clause(month: int, keyword: str) -> str:
            return f"PARTITION ({self._partition} = {month}) {keyword} {quote_sql_literal(self._month_folder(staging_dir, month))}"

        if not self.spec.partition:
            alter_clauses = [f"SET LOCATION {quote_sql_literal(staging_dir)}"]
        else:
            alter_clauses = [
                build_partition_clause(month, "SET LOCATION")
                for month in sorted(replaced_months)
            ]
            if new_months := sorted(months - replaced_months):
                alter_clauses.append(
                    "ADD "
                    + " ".join(
                        build_partition_clause(month, "LOCATION")
                        for month in new_months
                    )
                )
        for clause in alter_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")
        if replaced_months:
            self._mark_merged(replaced_months)
            self._folders.release(obsolete_dirs)
        return months

    def _month_folder(self, folder: str, month: int) -> str:
        return f"{folder}/{self._partition}={month}" if self.spec.partition else folder

    def _mark_merged(self, months: Collection[int]) -> None:
        unmerged = self.unmerged_months()
        if not unmerged.isdisjoint(months):
            self._set_unmerged(unmerged.difference(months))

    def _set_unmerged(self, months: set[int]) -> None:
        self.set_property(UNMERGED_PROPERTY, " ".join(map(str, sorted(months))))


def _parse_partition_month(partition_name: str) -> int:
    return int(partition_name.rpartition("=")[2])
