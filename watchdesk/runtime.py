"""Spark execution utilities: shared scratch storage, partition counts and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path that is shared by all executors and survives executor loss."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="watchdesk-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}_{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once and write it to shared scratch storage.

    The result has no lineage, survives executor loss, and has accurate size statistics, so Spark
    broadcasts it only when it really is small.
    """
    return store(rows, scratch_folder(rows.sparkSession, purpose))


class ScratchSpace:
    """Context manager that materializes DataFrames and deletes their scratch directories on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def keep(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize a DataFrame. The result must not be read after the ``with`` block exits."""
        self._made.append(scratch_folder(self._spark, purpose))
        return store(rows, self._made[-1])

    def keep_only(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize a DataFrame, then delete all earlier intermediate results in this scratch space."""
        materialized = self.keep(rows, purpose)
        self._delete_first(len(self._made) - 1)
        return materialized

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._delete_first(len(self._made))

    def _delete_first(self, count: int) -> None:
        for directory in self._made[:count]:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(directory)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
        del self._made[:count]


def get_target_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_fanout(rows: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition before a fan-out, where Spark would allocate too few tasks based on the input size."""
    return rows.repartition(
        get_target_partition_count(rows.sparkSession), *partition_keys
    )


def with_computed_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive columns via a generator so Spark does not inline them into every downstream filter."""
    return rows.select("*", inline(array(struct(*columns))))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def count_rows(frames: Mapping[T, DataFrame]) -> dict[T, int]:
    """Count the rows of several DataFrames in one Spark job."""
    tagged = union_all(
        df.select(lit(index).alias("frame")) for index, df in enumerate(frames.values())
    )
    counts = dict(tagged.groupBy("frame").count().collect())
    return {label: counts.get(index, 0) for index, label in enumerate(frames)}


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job summary. Reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_settings(**settings: object) -> None:
    """Raise ``ValueError`` listing every setting that is ``None`` or an empty string."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")
