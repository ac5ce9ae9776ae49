"""Feature engineering for alarms, excluding any information about how they were handled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    hour,
    lit,
    log1p,
    sort_array,
    transform,
    when,
)

from watchdesk.functions.keys import OBJECT_ID
from watchdesk.operators.joins import join_dimension
from watchdesk.plans.star import StarSchema

NUMERIC_FEATURES = ("log_signals", "log_alarm_signals")
FEATURES = ("traits", *NUMERIC_FEATURES)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)


def alarm_traits(star: StarSchema) -> DataFrame:
    """Return all alarms with ``FEATURES``: tokens for shift, object and signal categories, and log signal counts."""
    signals = star.with_signal_type(star.linked_events(), "category_id", "is_alarm")
    signal_stats = signals.groupBy("alarm_id").agg(
        count("*").alias("signals"),
        count_if("is_alarm").alias("alarm_signals"),
        sort_array(collect_set(col("category_id").cast("string"))).alias("categories"),
    )
    object_categories = star.object_codes().select(OBJECT_ID, "kateg_code")
    alarms = star.alarms()
    enriched = join_dimension(alarms, object_categories, OBJECT_ID).join(
        signal_stats, "alarm_id", "left"
    )

    shift = when(hour("created").isin(*NIGHT_HOURS), "night").otherwise("day")
    categorical_features = concat(
        array(
            shift,
            _categorical_feature("kateg_code", col("kateg_code")),
            _categorical_feature("alarmed", col("alarm_signals") > 0),
        ),
        _cross_with_categories(lit("category")),
        _cross_with_categories(shift),
    )
    numeric_features = (
        log1p(coalesce(name.removeprefix("log_"), lit(0))).alias(name)
        for name in NUMERIC_FEATURES
    )
    return enriched.select(
        *alarms.columns, categorical_features.alias("traits"), *numeric_features
    )


def _categorical_feature(name: str, value: Column) -> Column:
    return concat_ws("=", lit(name), value.cast("string"))


def _cross_with_categories(prefix: Column) -> Column:
    return transform(
        coalesce("categories", array()),
        lambda category: concat_ws("=", prefix, category),
    )
