"""Storage for staged and rejected source rows. They are unmasked, so they are kept out of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, sha2, struct, to_json

from watchdesk.operators.joins import MembershipFlagger, join_dimension
from watchdesk.runtime import require_settings, store
from watchdesk.warehouse.folders import Folders

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class UnmaskedRowStore:
    """Stores each load under ``<source_table>/load-<number>.<revision>``. Restrict access as for the source.

    Deleting rows writes a new revision of the load, and only the latest complete revision is read.
    """

    def __init__(
        self, spark: SparkSession, location: str, folders: Folders | None = None
    ) -> None:
        require_settings(location=location)
        self._spark = spark
        self._folders = folders or Folders(spark)
        self._location = self._folders.qualified(location)

    def folder(self, source_table: str) -> str:
        """Return the folder that holds a source table's rows."""
        return f"{self._location}/{source_table}"

    def add(self, source_table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new load and return the stored rows."""
        load_id = 1 + max(
            (existing_id for existing_id, _ in self._revisions(source_table)), default=0
        )
        return self._store(df, source_table, load_id, 0)

    def read(self, source_table: str) -> DataFrame | None:
        """Return the rows stored for a source table, or ``None`` if it has no complete loads.

        A row found in several loads keeps only its copies from the latest of them, so reruns add no duplicates.
        """
        if (stored_df := self._stored(source_table)) is None:
            return None
        row_hash = sha2(
            to_json(
                struct(*stored_df.drop("_load").columns), _MICROSECOND_TIMESTAMP_OPTIONS
            ),
            256,
        )
        hashed_df = stored_df.withColumn("_content", row_hash)
        latest_loads = hashed_df.groupBy("_content").agg(F.max("_load").alias("_load"))
        return join_dimension(
            hashed_df, latest_loads, ["_content", "_load"], "left_semi"
        ).drop("_content", "_load")

    def delete(self, source_table: str, flag_rows: MembershipFlagger) -> None:
        """Delete rows flagged by ``flag_rows`` by rewriting their loads, as ``Table.delete`` does with partitions."""
        if (stored_df := self._stored(source_table)) is None:
            return
        current_revisions = self._current(source_table)
        for (load_id,) in (
            flag_rows(stored_df, "_doomed")
            .filter("_doomed")
            .select("_load")
            .distinct()
            .collect()
        ):
            load_df = self._spark.read.parquet(
                self._path(source_table, load_id, current_revisions[load_id])
            )
            current_revisions[load_id] = 1 + max(
                revision
                for existing_id, revision in self._revisions(source_table)
                if existing_id == load_id
            )
            retained_df = (
                flag_rows(load_df, "_doomed")
                .filter("NOT _doomed")
                .select(*load_df.columns)
            )
            self._store(retained_df, source_table, load_id, current_revisions[load_id])
        stale_revisions = set(self._revisions(source_table)) - current_revisions.items()
        self._folders.release(
            self._path(source_table, *revision) for revision in stale_revisions
        )

    def _path(self, source_table: str, load_id: int, revision: int) -> str:
        return f"{self.folder(source_table)}/load-{load_id}.{revision}"

    def _store(
        self, df: DataFrame, source_table: str, load_id: int, revision: int
    ) -> DataFrame:
        folder = self._path(source_table, load_id, revision)
        self._folders.claim(folder)
        return store(df, folder)

    def _revisions(self, source_table: str) -> list[tuple[int, int]]:
        folder = self.folder(source_table)
        names = self._folders.children(folder) if self._folders.exists(folder) else []
        name_parts = (
            name.removeprefix("load-").split(".")
            for name in names
            if name.startswith("load-")
        )
        return sorted((int(load_id), int(revision)) for load_id, revision in name_parts)

    def _current(self, source_table: str) -> dict[int, int]:
        revisions = self._revisions(source_table)
        return dict(
            revision
            for revision in revisions
            if self._folders.exists(f"{self._path(source_table, *revision)}/_SUCCESS")
        )

    def _stored(self, source_table: str) -> DataFrame | None:
        paths = [
            self._path(source_table, *revision)
            for revision in self._current(source_table).items()
        ]
        if not paths:
            return None
        load_id = regexp_extract(
            "_metadata.file_path", r"/load-([0-9]+)\.[0-9]+/[^/]+$", 1
        ).cast("int")
        return self._spark.read.parquet(*paths, mergeSchema=True).withColumn(
            "_load", load_id
        )


class Quarantine(UnmaskedRowStore):
    """Stores rejected rows. Each task produces only a few, so writes are rebalanced to avoid small files."""

    def add(self, source_table: str, df: DataFrame) -> DataFrame:
        return super().add(source_table, df.hint("rebalance"))
