"""Forecast daily signal volume per event category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from watchdesk.functions.aggregates import sum_if
from watchdesk.plans.facts import FIRST_YEAR
from watchdesk.plans.star import StarSchema

# Hold out the archive's last four weeks by default, so the forecast can be compared with actuals.
HOLDOUT_START = date(2019, 12, 4)

LEVEL_DAYS = 56
YEAR_DAYS = 364

# Pseudocount added to each factor's numerator and denominator, which keeps factors for rare categories near 1.
PRIOR_EVENTS = 50


def daily_events(
    star: StarSchema,
    first_day: date = HOLDOUT_START,
    days: int = 28,
    history_start: date = date(FIRST_YEAR, 1, 1),
) -> DataFrame:
    """Return predicted and actual event counts per category for ``days`` days starting at ``first_day``.

    The model is fitted only on events before ``first_day``. Each prediction is the product of the recent
    daily level, a day-of-week factor and a seasonal factor from the same weeks in prior years.
    """
    history_days = (first_day - history_start).days
    if history_days < 1:
        raise ValueError("the forecast must begin after the history does")
    level_days = min(LEVEL_DAYS, history_days)
    day_offset = datediff(col("dttm").cast("date"), lit(first_day))
    events = star.with_signal_type(
        star.events().filter(day_offset < days), "category_name"
    )
    daily_counts = events.groupBy("category_name", day_offset.alias("day")).count()

    day = col("day")

    def count_events(condition: Column) -> Column:
        return sum_if(condition, "count")

    def count_prior_year_events(start: int, length: int) -> Column:
        """Count events in the same window across all prior years, scaled to the forecast horizon."""
        yearly_lags = range(YEAR_DAYS, history_days - level_days + 1, YEAR_DAYS)
        offsets = [start - lag + i for lag in yearly_lags for i in range(length)]
        return count_events((day < 0) & day.isin(offsets)) * days / length

    def smoothed_ratio(observed: Column, baseline: Column) -> Column:
        return (observed + PRIOR_EVENTS) / (baseline + PRIOR_EVENTS)

    level = count_events(day.between(-level_days, -1)) / level_days
    seasonal_factor = smoothed_ratio(
        count_prior_year_events(0, days),
        count_prior_year_events(-level_days, level_days),
    )
    weekday_factors = [
        smoothed_ratio(
            count_events((day < 0) & (pmod(day, 7) == i)), count_events(day < 0) / 7
        )
        for i in range(7)
    ]
    fitted = daily_counts.groupBy("category_name").agg(
        F.min("day").alias("first_seen"),
        (level * seasonal_factor).alias("expected"),
        array(*weekday_factors).alias("weekday_factors"),
        map_from_entries(collect_list(when(day >= 0, struct("day", "count")))).alias(
            "happened"
        ),
    )
    horizon = fitted.filter(col("first_seen") < 0).withColumn(
        "day", explode(sequence(lit(0), lit(days - 1)))
    )
    return horizon.select(
        "category_name",
        date_add(lit(first_day), day).alias("event_day"),
        coalesce(try_element_at("happened", day), lit(0)).alias("events"),
        (col("expected") * get("weekday_factors", day % 7)).alias("predicted_events"),
    )
