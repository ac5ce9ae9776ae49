"""Skew-tolerant many-to-one joins from facts to dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Adds a non-null boolean column with the given name to a DataFrame.
MembershipFlagger = Callable[[DataFrame, str], DataFrame]


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension of any size, even if the join key is heavily skewed.

    Spark broadcasts a small dimension, and otherwise splits the skewed partitions of the shuffle join.
    It skips that optimization if an aggregation before or after the join shares the shuffle, so the
    key's hash is added as an extra join key to force a separate shuffle.
    """
    join_keys = [on] if isinstance(on, str) else on
    left, right = (
        df.withColumn("_key_hash", F.hash(*join_keys)) for df in (facts, dimension)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def flag_membership(
    facts: DataFrame, members: DataFrame, on: str | list[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``members``, without dropping or duplicating rows."""
    member_keys = members.select(on).distinct().withColumn(flag_col, lit(True))
    return join_dimension(facts.drop(flag_col), member_keys, on).withColumn(
        flag_col, col(flag_col).isNotNull()
    )
