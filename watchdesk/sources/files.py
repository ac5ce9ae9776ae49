"""Reader for source tables stored as Parquet extracts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchdesk.runtime import count_rows, require_settings
from watchdesk.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class ParquetSource:
    """Source backed by a directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        require_settings(source_folder=self.folder)

    def table(self, name: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def found_columns(self, name: str) -> list[str]:
        """Return the column names inferred from one of the table's files."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet").columns

    def row_counts(self, names: Collection[str]) -> dict[str, int]:
        """Return the row count of each table. Spark reads only the Parquet footers."""
        return count_rows({name: self.table(name) for name in names})

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, limited to ``files_per_batch`` files per micro-batch if set."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark skips files over a week older than the newest. Streaming a single file requires a glob.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )
