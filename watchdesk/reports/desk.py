"""Reports on the monitoring desk's workload and response times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    hour,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from watchdesk.functions.aggregates import sum_if
from watchdesk.functions.times import MONTH_KEY, seconds_between
from watchdesk.operators.sequences import with_preceding_sum
from watchdesk.plans.star import StarSchema
from watchdesk.runtime import materialize

# Maps each alarm stage to its start and end timestamp columns.
STAGES = {
    "dispatch": ("created", "dispatched_at"),
    "travel": ("dispatched_at", "arrived_at"),
    "handling": ("created", "closed_at"),
}

DAYS_PER_WEEK = 7
YEAR_OVER_YEAR_OFFSET_DAYS = 364


def response_times(star: StarSchema) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum duration per month and stage.

    Quantiles are computed from a histogram with one-second bins, whose size depends on the range of durations
    rather than the number of alarms. Negative durations are excluded.
    """
    duration_columns = [
        seconds_between(col(start), col(end)).alias(stage)
        for stage, (start, end) in STAGES.items()
    ]
    durations = (
        star.alarms()
        .select(MONTH_KEY, *duration_columns)
        .unpivot(MONTH_KEY, list(STAGES), "stage", "seconds")
    )
    histogram = (
        durations.filter(col("seconds") >= 0)
        .groupBy(MONTH_KEY, "stage", "seconds")
        .count()
    )
    stage_window = Window.partitionBy(MONTH_KEY, "stage")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(stage_window.orderBy("seconds")),
            "total": F.sum("count").over(stage_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, col("seconds")))

    return cumulative_counts.groupBy(MONTH_KEY, "stage").agg(
        F.sum("count").alias("alarms"),
        (F.sum(col("seconds").cast("double") * col("count")) / F.sum("count")).alias(
            "mean_seconds"
        ),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def load_by_hour(star: StarSchema) -> DataFrame:
    """Count alarms and dispatches for each of the 168 hours of the week; Monday is weekday 1."""
    alarms = star.alarms()
    alarms_by_hour = alarms.groupBy(
        (weekday("created") * 24 + hour("created")).alias("id")
    )
    counts = alarms_by_hour.agg(
        count("*").alias("alarms"), count("dispatched_at").alias("dispatched")
    )
    hours_of_week = alarms.sparkSession.range(0, DAYS_PER_WEEK * 24, numPartitions=1)
    return (
        hours_of_week.join(counts, "id", "left")
        .fillna(0)
        .select(
            (floor(col("id") / 24) + 1).cast("int").alias("weekday_no"),
            (col("id") % 24).cast("int").alias("hour_no"),
            "alarms",
            "dispatched",
            try_divide("dispatched", "alarms").alias("dispatch_rate"),
        )
    )


def daily_trend(star: StarSchema) -> DataFrame:
    """Count alarms for every calendar day, with a 7-day moving average and the count 52 weeks earlier."""
    daily_counts = (
        star.alarms().groupBy(col("created").cast("date").alias("day")).count()
    )
    date_range = daily_counts.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    date_spine = date_range.select(
        posexplode(sequence("first", "last")).alias("day_no", "alarm_day")
    )

    # Replicate each day's count to the dates whose moving average or year-over-year value depends on it.
    lags = explode(lit([*range(DAYS_PER_WEEK), YEAR_OVER_YEAR_OFFSET_DAYS])).alias(
        "lag"
    )
    lagged_counts = daily_counts.select("*", lags).withColumn(
        "alarm_day", date_add("day", "lag")
    )

    lag, day_no = col("lag"), col("day_no")
    year_ago_count = when(
        day_no >= YEAR_OVER_YEAR_OFFSET_DAYS,
        sum_if(lag == YEAR_OVER_YEAR_OFFSET_DAYS, "count"),
    )
    return (
        date_spine.join(lagged_counts, "alarm_day", "left")
        .groupBy("alarm_day", "day_no")
        .agg(
            sum_if(lag == 0, "count").alias("alarms"),
            (
                sum_if(lag < DAYS_PER_WEEK, "count")
                / least(day_no + 1, lit(DAYS_PER_WEEK))
            ).alias("mean_7d"),
            year_ago_count.alias("alarms_year_ago"),
        )
        .drop("day_no")
    )


def open_peaks(star: StarSchema) -> DataFrame:
    """Return each day's peak number of concurrently open alarms and the time it was first reached.

    A running total is computed independently for each day, starting from zero, over at most one row per second.
    The cumulative net change of all earlier days then gives the number of alarms open at midnight.
    """
    alarms = star.alarms().filter(col("closed_at") > col("created"))
    open_delta = struct(col("created").alias("moment"), lit(1).alias("step"))
    close_delta = struct(col("closed_at").alias("moment"), lit(-1).alias("step"))
    deltas_by_second = alarms.select(inline(array(open_delta, close_delta))).groupBy(
        "moment"
    )
    net_deltas = deltas_by_second.agg(
        F.sum("step").alias("step"), count_if(col("step") > 0).alias("opened")
    )

    peak_sort_key = struct((-col("risen")).alias("depth"), "moment")
    daily_stats = (
        net_deltas.withColumn("alarm_day", col("moment").cast("date"))
        .withColumn(
            "risen",
            F.sum("step").over(Window.partitionBy("alarm_day").orderBy("moment")),
        )
        .groupBy("alarm_day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("step").alias("change"),
            F.min(when(col("opened") > 0, peak_sort_key)).alias("peak"),
        )
    )
    with_midnight_counts = with_preceding_sum(
        materialize(daily_stats, "alarm_days"),
        [],
        ["alarm_day"],
        col("change"),
        "at_midnight",
    )
    return with_midnight_counts.filter(col("opened") > 0).selectExpr(
        "alarm_day",
        "opened",
        "at_midnight - peak.depth AS peak_open",
        "peak.moment AS peak_at",
    )
