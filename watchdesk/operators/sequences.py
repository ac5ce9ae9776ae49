"""Skew-resistant window calculations over each key's ordered rows.

A plain window sorts all rows of a key in one task, and one faulty object can send a large share of
all events. This module samples the input to detect hot keys and pick boundaries that split them into
slices of similar size. The window runs per slice, and each slice receives the one row or value it
needs from the preceding slices. Sampling only affects the boundaries, so results are exact.

Key and order columns must be non-null and together uniquely identify a row. ``df`` is scanned two or three
times, so it should be materialized or be a scan with only cheap transformations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lag,
    last,
    lit,
    max_by,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from watchdesk.runtime import (
    get_target_partition_count,
    materialize,
    with_computed_once,
)

MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32


class _Accumulator(NamedTuple):
    """Functions to aggregate over a window, aggregate a whole slice, and merge in the preceding slices' result."""

    along_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


_LAST = _Accumulator(
    along_window=lambda value: last(value, ignorenulls=True),
    over_slice=lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    combine=coalesce,
)
_SUM = _Accumulator(
    along_window=F.sum,
    over_slice=lambda value, sort_key: F.sum(value),
    combine=lambda current, carry: coalesce(current + carry, current, carry),
)


def with_lag(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` for each of ``columns`` from the key's previous row, or null if there is none."""

    def lag_columns(*partition_by: str) -> dict[str, Column]:
        return {
            f"previous_{name}": lag(name).over(
                Window.partitionBy(*partition_by).orderBy(*order_by)
            )
            for name in columns
        }

    sliced_df = _split_hot_keys(df, list(key), list(order_by))
    if sliced_df is None:
        return df.withColumns(lag_columns(*key))

    # A boundary row is the last row of its slice. Replicate it to the next slice as the lag of that slice's first row.
    slice_id = col("_slice")
    is_boundary = get("_fences", slice_id) == struct(*order_by)
    target_slice = explode(
        when(is_boundary, array(slice_id, slice_id + 1)).otherwise(array(slice_id))
    ).alias("_visited")
    lagged_df = sliced_df.select(*df.columns, slice_id, target_slice).withColumns(
        lag_columns(*key, "_visited")
    )
    return lagged_df.filter(col("_visited") == slice_id).drop("_slice", "_visited")


def with_last_preceding_value(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the last non-null ``value`` from the key's preceding rows, or null. Equivalent to an as-of self-join."""
    return _accumulate(
        df.withColumn(name, value), list(key), list(order_by), name, _LAST
    )


def with_preceding_sum(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over the key's preceding rows, or 0 if there are none."""
    totals_df = _accumulate(
        df.withColumn(name, value), list(key), list(order_by), name, _SUM
    )
    return totals_df.withColumn(name, coalesce(name, lit(0)))


def _accumulate(
    df: DataFrame,
    key: list[str],
    order_by: list[str],
    name: str,
    accumulator: _Accumulator,
) -> DataFrame:
    def aggregate_preceding(partition_by: list[str], sort_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return accumulator.along_window(col(name)).over(window)

    sliced_df = _split_hot_keys(df, key, order_by)
    if sliced_df is None:
        return df.withColumn(name, aggregate_preceding(key, order_by))

    slice_key = [*key, "_slice"]
    # Small enough to broadcast: one row per hot-key slice, so only a few per target partition.
    carry_df = (
        sliced_df.filter(col("_fences").isNotNull())
        .groupBy(*slice_key)
        .agg(accumulator.over_slice(col(name), struct(*order_by)).alias(name))
        .select(*slice_key, aggregate_preceding(key, ["_slice"]).alias("_carried"))
    )
    return (
        sliced_df.drop("_fences")
        .withColumn(name, aggregate_preceding(slice_key, order_by))
        .join(broadcast(carry_df), slice_key, "left")
        .withColumn(name, accumulator.combine(col(name), col("_carried")))
        .select(*df.columns)
    )


def _split_hot_keys(
    df: DataFrame, key: list[str], order_by: list[str]
) -> DataFrame | None:
    """Add ``_fences`` (boundaries, null unless the key is hot) and ``_slice``; return ``None`` if no key fills two slices."""
    boundaries_df = _find_slice_boundaries(df, key, order_by)
    if (
        boundaries_df is None
        or (boundaries_arrow := boundaries_df.toArrow()).num_rows == 0
    ):
        return None

    # There is at most one boundary per slice, which limits the broadcast size.
    lookup_df = df.sparkSession.createDataFrame(boundaries_arrow, boundaries_df.schema)
    with_boundaries_df = (
        df.join(broadcast(lookup_df), key, "left")
        if key
        else df.withColumn("_fences", lookup_df.scalar())
    )
    sliced_df = with_boundaries_df.withColumn("_slice", lit(0))
    # A row's slice id is the number of boundaries before it, found by binary search. Each step references the previous
    # one several times, so as plain columns the steps would be inlined into an expression of exponential size.
    for bit in reversed(range(max(map(len, boundaries_arrow["_fences"])).bit_length())):
        candidate_slice = col("_slice") + 2**bit
        is_after_boundary = get("_fences", candidate_slice - 1) < struct(*order_by)
        updated_slice = (
            when(is_after_boundary, candidate_slice)
            .otherwise(col("_slice"))
            .alias("_narrowed")
        )
        sliced_df = (
            with_computed_once(sliced_df, updated_slice)
            .drop("_slice")
            .withColumnRenamed("_narrowed", "_slice")
        )
    return sliced_df


def _find_slice_boundaries(
    df: DataFrame, key: list[str], order_by: list[str]
) -> DataFrame | None:
    """Return each hot key's sorted boundaries as ``_fences`` using a single scan, or ``None`` for a small input."""
    samples_per_slice = min(SAMPLES_PER_SLICE, MIN_SLICE_ROWS)

    def is_sampled(rows_per_slice: int) -> Column:
        """Match about ``samples_per_slice`` rows per slice. Hash-based rather than random, so it applies at the scan."""
        return (
            shiftrightunsigned(xxhash64(*order_by), 2)
            < 2**62 * samples_per_slice // rows_per_slice
        )

    # The initial sample also estimates the input size, which determines how much to downsample to cap the slice count.
    sample_df = materialize(
        df.filter(is_sampled(MIN_SLICE_ROWS)).select(*key, *order_by).hint("rebalance"),
        "fence_sample",
    )
    estimated_rows = sample_df.count() * MIN_SLICE_ROWS // samples_per_slice
    if estimated_rows < 2 * MIN_SLICE_ROWS:
        return None
    rows_per_slice = max(
        MIN_SLICE_ROWS,
        estimated_rows
        // (SLICES_PER_PARTITION * get_target_partition_count(df.sparkSession)),
    )

    boundary_indices = sequence(
        lit(samples_per_slice),
        size("places") - samples_per_slice,
        lit(samples_per_slice),
    )
    return (
        sample_df.filter(is_sampled(rows_per_slice))
        .groupBy(*key)
        .agg(sort_array(collect_list(struct(*order_by))).alias("places"))
        .filter(size("places") >= 2 * samples_per_slice)
        .select(
            *key,
            transform(boundary_indices, lambda index: get("places", index)).alias(
                "_fences"
            ),
        )
    )
