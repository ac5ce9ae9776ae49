"""Reports on the events sent by monitored objects."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    try_divide,
    unix_date,
    when,
)

from watchdesk.functions.aggregates import id_range, collect_ids_in_range, sum_if
from watchdesk.functions.keys import OBJECT_ID, is_sentinel
from watchdesk.functions.times import MONTH_KEY
from watchdesk.plans.facts import FIRST_YEAR
from watchdesk.plans.star import StarSchema
from watchdesk.warehouse.specs import DIM_EVENT_TYPES

# Grains of the volume rollup, indexed by how many of its three dimensions are rolled up.
GRAINS = ("category", "month", "year", "total")


def enriched(star: StarSchema, include_orphans: bool = True) -> DataFrame:
    """Build the denormalized dashboard view: one row per event, with its masked object and type where known."""
    event_columns = ["event_id", "dttm", OBJECT_ID, "has_object_ref", "mess_low"]
    object_columns = [
        "object_name",
        "address",
        "client_id",
        "kateg_name",
        "status_name",
        "hardware_name",
    ]
    type_columns = ["alarm_mess", "category_name", "is_alarm"]
    events = star.events_with_object(*object_columns)
    if not include_orphans:
        events = events.filter("has_object_ref")
    # Event types are keyed by a one-byte code, so the table is small enough to broadcast.
    event_types = broadcast(
        star.table(DIM_EVENT_TYPES).select("mess_low", *type_columns)
    )
    return events.join(event_types, "mess_low", "left").select(
        *event_columns, *object_columns, *type_columns
    )


def alarm_conversion(star: StarSchema) -> DataFrame:
    """Compute the share of events linked to an alarm per month and category, counting each event once.

    Ids are packed into one row per id range before the shuffle, so the join runs on ranges rather than events.
    """
    range_key = id_range("event_id")
    ids_in_range = collect_ids_in_range("event_id")
    linked_ranges = (
        star.links()
        .join(star.alarms(), "alarm_id", "left_semi")
        .groupBy(range_key)
        .agg(ids_in_range.alias("linked"))
    )
    categorized_events = star.with_signal_type(star.events(), "category_name")
    converted_count = coalesce(array_size(array_intersect("sent", "linked")), lit(0))
    return (
        categorized_events.groupBy(range_key, MONTH_KEY, "category_name")
        .agg(ids_in_range.alias("sent"))
        .join(linked_ranges, "id_range", "left")
        .groupBy(MONTH_KEY, "category_name")
        .agg(
            F.sum(array_size("sent")).alias("events"),
            F.sum(converted_count).alias("converted"),
        )
        .withColumn("rate", try_divide("converted", "events"))
    )


def volume_rollup(star: StarSchema) -> DataFrame:
    """Count events, alarm signals and distinct objects in total, per year, per month, and per month and category.

    Only an object's first row in each group adds to the object count. This turns distinct counts into sums,
    so the rollup runs on a few hundred rows instead of four copies of the data.
    """
    dimensions = ["event_year", MONTH_KEY, "category_name"]
    # Pre-aggregate to one row per object, month and category so high-volume objects do not skew the window.
    object_counts = (
        star.with_signal_type(star.events(), "category_name", "is_alarm")
        .groupBy(MONTH_KEY, "category_name", OBJECT_ID)
        .agg(count("*").alias("events"), count_if("is_alarm").alias("alarm_signals"))
        .withColumn("event_year", (col(MONTH_KEY) / 100).cast("int"))
    )
    object_window = Window.partitionBy(OBJECT_ID).orderBy(MONTH_KEY)
    # Index in GRAINS of the coarsest grain at which this row is the object's first occurrence.
    first_seen_grain = (
        when(is_sentinel(col(OBJECT_ID)), -1)
        .when(lag(MONTH_KEY).over(object_window) == col(MONTH_KEY), 0)
        .when(lag("event_year").over(object_window) == col("event_year"), 1)
        .when(lag("event_year").over(object_window).isNotNull(), 2)
        .otherwise(3)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("events", "alarm_signals")]
    grouped_counts = object_counts.withColumn("first_at", first_seen_grain).groupBy(
        *dimensions, "first_at"
    )
    partial_totals = grouped_counts.agg(*sum_exprs, count("*").alias("rows"))

    grain_index = bit_count(grouping_id())
    objects_by_grain = array(
        *(sum_if(col("first_at") >= index, "rows") for index in range(len(GRAINS)))
    )
    totals = partial_totals.rollup(*dimensions).agg(
        get(lit(list(GRAINS)), grain_index).alias("grain"),
        *sum_exprs,
        get(objects_by_grain, grain_index).alias("objects"),
    )
    return totals.select("grain", *dimensions, "events", "alarm_signals", "objects")


def day_anomalies(
    star: StarSchema,
    history_start: date = date(FIRST_YEAR, 1, 1),
    baseline_days: int = 28,
    factor: int = 5,
    min_events: int = 10,
) -> DataFrame:
    """Find days when an object's event count exceeds ``factor`` times its daily mean over the prior ``baseline_days``."""
    event_day = col("dttm").cast("date").alias("event_day")
    daily_counts = (
        star.object_events()
        .groupBy(OBJECT_ID, event_day)
        .agg(count("*").alias("events"))
    )
    # The input has one row per object and day, so high-volume objects do not skew the window.
    baseline_window = (
        Window.partitionBy(OBJECT_ID)
        .orderBy(unix_date("event_day"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumn(
        "earlier", coalesce(F.sum("events").over(baseline_window), lit(0))
    )
    anomalies = with_baseline.filter(
        (col("event_day") >= lit(history_start + timedelta(days=baseline_days)))
        & (col("events") >= min_events)
        & (col("events") * baseline_days > col("earlier") * factor)
    )
    return anomalies.select(
        OBJECT_ID,
        "event_day",
        "events",
        (col("earlier") / baseline_days).alias("baseline"),
    )
