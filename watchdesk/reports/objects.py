"""Reports on monitored premises (objects)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    day,
    floor,
    month,
    substring_index,
    when,
    year,
)

from watchdesk.functions.aggregates import sum_if
from watchdesk.functions.keys import OBJECT_ID
from watchdesk.functions.times import DAY_SECONDS, local_time_literal, seconds_between
from watchdesk.plans.facts import ARCHIVE_END
from watchdesk.plans.star import StarSchema
from watchdesk.plans.vocabulary import LINK_LOST

GUARDED_CODE = 1


def by_settlement(star: StarSchema) -> DataFrame:
    """Count objects per settlement, using the settlement name from the masked address."""
    settlement = substring_index("address", ",", 1).alias("settlement")
    return star.objects().groupBy(settlement).agg(count("*").alias("objects"))


def age_profile(star: StarSchema, as_of: datetime = ARCHIVE_END) -> DataFrame:
    """Count objects by card age in full years. The age is null for cards created after ``as_of``."""
    created_date = col("created_date")
    as_of_ts = local_time_literal(as_of)

    def anniversary_sort_key(ts: Column) -> Column:
        time_of_day = seconds_between(ts.cast("date").cast("timestamp_ntz"), ts)
        return (month(ts) * 100 + day(ts)) * DAY_SECONDS + time_of_day

    years = (
        as_of.year
        - year(created_date)
        - (anniversary_sort_key(created_date) > anniversary_sort_key(as_of_ts)).cast(
            "int"
        )
    )
    return (
        star.objects()
        .groupBy(when(created_date <= as_of_ts, years).alias("age_years"))
        .agg(count("*").alias("objects"))
    )


def contract_profile(star: StarSchema) -> DataFrame:
    """Return the object count and the first and last contract dates for each client."""
    per_client = star.objects().groupBy("client_id")
    return per_client.agg(
        count("*").alias("objects"),
        F.min("contract_date").alias("first_contract"),
        F.max("contract_date").alias("last_contract"),
    )


def hardware_reliability(star: StarSchema) -> DataFrame:
    """Compute radio link losses and alarms per object by hardware model, including objects with no events."""
    is_link_loss = col("mess_low").isin(star.codes_worded(LINK_LOST)[LINK_LOST])
    per_object = star.activity(is_link_loss.alias("lost")).groupBy(OBJECT_ID)
    event_counts = per_object.agg(
        F.sum("events").alias("events"),
        sum_if(col("lost"), "events").alias("link_losses"),
    )
    alarm_counts = star.alarms().groupBy(OBJECT_ID).agg(count("*").alias("alarms"))
    count_columns = ["events", "link_losses", "alarms"]
    return (
        star.objects()
        .join(event_counts, OBJECT_ID, "left")
        .join(alarm_counts, OBJECT_ID, "left")
        .fillna(0, count_columns)
        .groupBy("hardware_name")
        .agg(
            count("*").alias("objects"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .withColumn("losses_per_object", col("link_losses") / col("objects"))
        .withColumn("alarms_per_object", col("alarms") / col("objects"))
    )


def silent(
    star: StarSchema, as_of: datetime = ARCHIVE_END, quiet_days: int = 30
) -> DataFrame:
    """Return guarded objects with no events in the ``quiet_days`` before ``as_of``, including those never seen."""
    as_of_ts = local_time_literal(as_of)
    prior_activity = star.activity((col("dttm") < as_of_ts).alias("earlier")).filter(
        "earlier"
    )
    last_activity = prior_activity.groupBy(OBJECT_ID).agg(
        F.max("last_seen").alias("last_seen")
    )
    guarded = (
        star.object_codes()
        .filter(col("guard_code") == GUARDED_CODE)
        .join(last_activity, OBJECT_ID, "left")
    )
    last_seen = col("last_seen")
    inactive = guarded.filter(
        last_seen.isNull()
        | (last_seen < local_time_literal(as_of - timedelta(days=quiet_days)))
    )
    silent_days = floor(seconds_between(last_seen, as_of_ts) / DAY_SECONDS)
    return inactive.select(
        OBJECT_ID, "client_id", "last_seen", silent_days.alias("silent_days")
    )
