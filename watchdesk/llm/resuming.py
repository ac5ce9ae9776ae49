"""Persistent checkpoints that let a long-running job resume after its last completed stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, format_string, lit, xxhash64

from watchdesk.runtime import store
from watchdesk.warehouse.folders import Folders


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    combined_hash = coalesce(
        bit_xor(xxhash64("path", "length", "modificationTime")), lit(0)
    )
    return files.select(format_string("%016x", combined_hash)).first()[0]


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from ``folder``, or call ``compute`` and checkpoint its result.

    Each attempt writes to its own subfolder, so output from an interrupted attempt is never read or overwritten.
    """
    folder_manager = Folders(spark)
    for attempt in (
        sorted(folder_manager.children(folder)) if folder_manager.exists(folder) else ()
    ):
        if folder_manager.exists(f"{folder}/{attempt}/_SUCCESS"):
            return spark.read.parquet(f"{folder}/{attempt}")
    return store(compute(), folder_manager.fresh(folder))
