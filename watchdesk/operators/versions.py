"""Deduplication of versioned rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def latest(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as ordered by the ``version`` columns.

    Spark applies the top-1 limit within each input partition before the shuffle, so even a heavily
    duplicated key shuffles only one row per partition.
    """
    window = Window.partitionBy(*key).orderBy(*(desc(column) for column in version))
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )
