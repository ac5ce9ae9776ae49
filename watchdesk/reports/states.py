"""Reports on state intervals bounded by start and end events: armed, radio link down and mains down."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from watchdesk.functions.aggregates import sum_if
from watchdesk.functions.keys import OBJECT_ID
from watchdesk.functions.times import local_time_literal, month_key, seconds_between
from watchdesk.operators.sequences import with_last_preceding_value, with_lag
from watchdesk.plans import vocabulary
from watchdesk.plans.facts import ARCHIVE_END
from watchdesk.plans.star import StarSchema
from watchdesk.runtime import materialize

# Message texts of the (start, end) events for each state.
OUTAGES = {
    "link": (vocabulary.LINK_LOST, vocabulary.LINK_RESTORED),
    "mains": (vocabulary.MAINS_LOST, vocabulary.MAINS_RESTORED),
}
GUARD_STATES = {"armed": (vocabulary.ARMED, vocabulary.DISARMED)}
SERVICE_STATES = {
    **GUARD_STATES,
    "link_down": OUTAGES["link"],
    "mains_down": OUTAGES["mains"],
}


def outages(star: StarSchema) -> DataFrame:
    """Return radio link and mains outages, from an object's first loss event to the next recovery, if any."""
    partition_keys = [OBJECT_ID, "state"]
    is_loss = col("begins")
    recovery_id = when(~is_loss, col("event_id"))
    # Events after one recovery, up to and including the next, form one outage if any of them is a loss.
    intervals = (
        with_last_preceding_value(
            _get_state_events(star, OUTAGES),
            partition_keys,
            ["dttm", "event_id"],
            recovery_id,
            "last_recovery",
        )
        .groupBy(*partition_keys, "last_recovery")
        .agg(
            F.min(when(is_loss, struct("dttm", "event_id"))).alias("opening"),
            F.max(when(~is_loss, col("dttm"))).alias("ended_at"),
            count_if(is_loss).alias("loss_signals"),
        )
    )
    return intervals.filter(col("loss_signals") > 0).select(
        col("opening.event_id").alias("start_event_id"),
        OBJECT_ID,
        col("state").alias("outage_kind"),
        col("opening.dttm").alias("started_at"),
        "ended_at",
        seconds_between(col("opening.dttm"), col("ended_at")).alias("outage_seconds"),
        "loss_signals",
    )


def guard_state_at_alarms(star: StarSchema) -> DataFrame:
    """Return the guard state at each alarm, from the object's latest arm or disarm event at or before it."""
    guard_events = (
        _get_state_events(star, GUARD_STATES)
        .withColumnRenamed("event_id", "id")
        .withColumn("is_alarm", lit(False))
    )
    alarms = star.object_alarms().select(
        OBJECT_ID,
        col("created").alias("dttm"),
        col("alarm_id").alias("id"),
        lit(True).alias("is_alarm"),
    )
    # As-of join via one timeline per object. Arm and disarm events sort before alarms in the same second.
    timeline = guard_events.unionByName(alarms, allowMissingColumns=True)
    guard_event = when(~col("is_alarm"), struct("begins", "id", "dttm"))
    is_armed = col("switch.begins")
    return (
        with_last_preceding_value(
            timeline, [OBJECT_ID], ["dttm", "is_alarm", "id"], guard_event, "switch"
        )
        .filter("is_alarm")
        .select(
            col("id").alias("alarm_id"),
            OBJECT_ID,
            when(is_armed, "armed")
            .when(~is_armed, "disarmed")
            .otherwise("unknown")
            .alias("guard_state"),
            col("switch.id").alias("state_event_id"),
            seconds_between(col("switch.dttm"), col("dttm")).alias("state_seconds"),
        )
    )


def monthly_service_time(star: StarSchema, as_of: datetime = ARCHIVE_END) -> DataFrame:
    """Compute armed, link-down and mains-down seconds per object and month, for billing and refunds.

    A state lasts until its next event, or until ``as_of``. Months with no time in any state are omitted.
    """
    as_of_ts = local_time_literal(as_of)
    # These sort keys give reverse chronological order, so lag returns the next event in time.
    reverse_sort_keys = {
        "seconds_left": seconds_between(col("dttm"), as_of_ts),
        "ids_left": bitwise_not("event_id"),
    }
    state_events = (
        _get_state_events(star, SERVICE_STATES)
        .filter(col("dttm") < as_of_ts)
        .withColumns(reverse_sort_keys)
    )
    start = col("dttm")
    end = coalesce("previous_dttm", as_of_ts)
    intervals = with_lag(
        state_events, [OBJECT_ID, "state"], list(reverse_sort_keys), ["dttm"]
    ).filter("begins")

    month_diff = (year(end) - year(start)) * 12 + F.month(end) - F.month(start)
    month = add_months(trunc(start, "month"), "month_no")
    month_start = month.cast("timestamp_ntz")
    month_end = add_months(month, 1).cast("timestamp_ntz")
    return (
        intervals.withColumn("month_no", explode(sequence(lit(0), month_diff)))
        .withColumn(
            "seconds",
            seconds_between(greatest(start, month_start), least(end, month_end)),
        )
        .filter(col("seconds") > 0)
        .groupBy(OBJECT_ID, month_key(month))
        .agg(
            *(
                sum_if(col("state") == state, "seconds").alias(f"{state}_seconds")
                for state in SERVICE_STATES
            )
        )
    )


def _get_state_events(
    star: StarSchema, states: dict[str, tuple[str, str]]
) -> DataFrame:
    """Return the events that start or end the given states, with the ``state`` name and a ``begins`` flag.

    The result is materialized because it is a small subset of all events and is read several times.
    """
    codes = star.codes_worded(
        *(message for pair in states.values() for message in pair)
    )
    codes_by_state = {
        state: codes[start] + codes[end] for state, (start, end) in states.items()
    }
    event_code = col("mess_low")
    state_events = star.object_events(
        [code for state_codes in codes_by_state.values() for code in state_codes]
    ).select(
        OBJECT_ID,
        coalesce(
            *(
                when(event_code.isin(state_codes), state)
                for state, state_codes in codes_by_state.items()
            )
        ).alias("state"),
        "dttm",
        "event_id",
        event_code.isin(
            [code for start, _ in states.values() for code in codes[start]]
        ).alias("begins"),
    )
    return materialize(state_events, "state_signals")
