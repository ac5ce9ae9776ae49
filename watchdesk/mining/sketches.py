"""Approximate aggregations using sketches: fixed-size summaries built per partition and merged by Spark."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    substring_index,
)

from watchdesk.functions.keys import OBJECT_ID
from watchdesk.functions.times import MONTH_KEY, seconds_between
from watchdesk.operators.sequences import with_lag
from watchdesk.plans.star import StarSchema
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import TableSpec

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# With this many counters, the error in an estimated count is below 0.04% of the month's events.
TRACKED_SENDERS = 10_000


def store_daily_sketches(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Store each day's event count and a HyperLogLog sketch of its active objects, and return the table."""
    events_by_day = star.object_events().groupBy(
        col("dttm").cast("date").alias("event_day")
    )
    sketch = hll_sketch_agg(OBJECT_ID, SKETCH_REGISTER_BITS)
    sketches = events_by_day.agg(count("*").alias("events"), sketch.alias("sketch"))
    table = warehouse.create_table(TableSpec.like("daily_object_sketches", sketches))
    table.replace(sketches)
    return table.read()


def estimate_active_objects(sketches: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct objects per day and over a trailing window, using only the daily sketches."""
    window_end_days = sequence("event_day", date_add("event_day", trailing_days - 1))
    trailing = (
        sketches.select(explode(window_end_days).alias("event_day"), "sketch")
        .groupBy("event_day")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"objects_{trailing_days}d"
            )
        )
    )
    daily = sketches.select(
        "event_day", "events", hll_sketch_estimate("sketch").alias("objects_day")
    )
    return daily.join(trailing, "event_day")


def estimate_active_objects_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> int:
    """Estimate the number of distinct objects in an inclusive date range."""
    sketches_in_range = sketches.filter(col("event_day").between(first_day, last_day))
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ]


def signal_gap_quantiles(star: StarSchema) -> DataFrame:
    """Estimate the p50, p90 and p99 time from each event type to the same object's next event."""
    events = star.object_events().select(OBJECT_ID, "dttm", "event_id", "mess_low")
    lagged = with_lag(events, [OBJECT_ID], ["dttm", "event_id"], ["mess_low", "dttm"])
    gap = seconds_between(col("previous_dttm"), col("dttm"))
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        gap, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        lagged.dropna(subset="previous_dttm")
        .groupBy(col("previous_mess_low").alias("mess_low"))
        .agg(
            count("*").alias("gaps"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def heavy_senders(star: StarSchema, min_share: float = 0.004) -> DataFrame:
    """Find the (object, event type) pairs estimated to account for at least ``min_share`` of each month's events.

    A single scan builds a frequent-items sketch per month, so the long tail of rare pairs is never shuffled.
    """
    if min_share < 10 / TRACKED_SENDERS:
        raise ValueError(f"a share of {min_share} is too close to the sketch's error")
    pair_key = concat_ws(":", OBJECT_ID, col("mess_low").cast("string"))
    # At this share, counts are overestimated by less than 2x, so at most 2 / min_share pairs can qualify.
    candidates = call_function(
        "approx_top_k", pair_key, lit(int(2 / min_share)), lit(TRACKED_SENDERS)
    )
    monthly = (
        star.events()
        .groupBy(MONTH_KEY)
        .agg(count("*").alias("month_events"), candidates.alias("top"))
    )
    heavy_hitters = monthly.select("*", inline("top")).filter(
        col("count") >= col("month_events") * min_share
    )
    return heavy_hitters.select(
        MONTH_KEY,
        substring_index("item", ":", 1).alias(OBJECT_ID),
        substring_index("item", ":", -1).cast("smallint").alias("mess_low"),
        "month_events",
        col("count").alias("estimated_events"),
    )
