"""Data quality checks on the loaded star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    size,
    stack,
    struct,
    try_divide,
    when,
)

from watchdesk.functions.aggregates import sum_if
from watchdesk.functions.keys import OBJECT_ID, SYSTEM_ID, UNKNOWN_ID, is_sentinel
from watchdesk.functions.times import seconds, seconds_between
from watchdesk.operators.sequences import with_preceding_sum, with_lag
from watchdesk.plans.star import StarSchema
from watchdesk.runtime import materialize, union_all
from watchdesk.warehouse import specs
from watchdesk.warehouse.specs import LOADED_AT, RAW_ALARMS, RAW_EVENTS, TableSpec

# The six foreign keys as (child table, parent table, join key). None is enforced at load time.
FOREIGN_KEYS = (
    (RAW_EVENTS, specs.DIM_OBJECTS, OBJECT_ID),
    (RAW_EVENTS, specs.DIM_EVENT_TYPES, "mess_low"),
    (RAW_ALARMS, specs.DIM_OBJECTS, OBJECT_ID),
    (RAW_ALARMS, specs.DIM_OUTCOMES, "result_code"),
    (specs.FACT_ALARM_EVENTS, RAW_EVENTS, "event_id"),
    (specs.FACT_ALARM_EVENTS, RAW_ALARMS, "alarm_id"),
)

# Maps each rule name to two alarm timestamp columns; the second must not precede the first.
TIME_ORDER_RULES = {
    "closed_before_created": ("created", "closed_at"),
    "dispatched_before_created": ("created", "dispatched_at"),
    "arrived_before_dispatched": ("dispatched_at", "arrived_at"),
    "closed_before_arrived": ("arrived_at", "closed_at"),
}


def orphan_events(star: StarSchema) -> DataFrame:
    """Return a one-row summary of events with no matching card, system events and events from unknown senders."""
    counts = star.flagged_activity().agg(
        sum_if(lit(True), "events").alias("events"),
        sum_if(~col("has_object_ref"), "events").alias("orphans"),
        sum_if(col(OBJECT_ID) == SYSTEM_ID, "events").alias("system_events"),
        sum_if(col(OBJECT_ID) == UNKNOWN_ID, "events").alias("unknown_events"),
    )
    return counts.withColumn("orphan_share", try_divide("orphans", "events"))


def orphan_keys(star: StarSchema) -> DataFrame:
    """Summarize objects that have events but no matching card, so that their cards can be restored."""
    events_by_object = star.orphan_events().groupBy(OBJECT_ID)
    # Both collect_set results are bounded: dates by the calendar range, event types by the one-byte code.
    return events_by_object.agg(
        count("*").alias("events"),
        F.min("dttm").alias("first_seen"),
        F.max("dttm").alias("last_seen"),
        size(collect_set(col("dttm").cast("date"))).cast("bigint").alias("active_days"),
        size(collect_set("mess_low")).cast("bigint").alias("event_types"),
    )


def alarm_fill_rates(star: StarSchema) -> DataFrame:
    """Compute the non-null rate of each alarm column. For ``dispatched_at`` this is the crew dispatch rate."""
    columns = [field.name for field in RAW_ALARMS.fields if field.name != LOADED_AT]
    counts = star.alarms().agg(
        count("*").alias("total"), *(count(name).alias(name) for name in columns)
    )
    non_null_counts = counts.unpivot("total", columns, "column_name", "filled")
    return non_null_counts.select(
        "column_name",
        "filled",
        "total",
        try_divide("filled", "total").alias("fill_rate"),
    )


def dangling_references(star: StarSchema) -> DataFrame:
    """Count null and unmatched values for each foreign key."""
    tables = {
        specs.DIM_OBJECTS: star.object_codes(),
        specs.DIM_EVENT_TYPES: star.table(specs.DIM_EVENT_TYPES),
        specs.DIM_OUTCOMES: star.table(specs.DIM_OUTCOMES),
        RAW_EVENTS: star.events(),
        RAW_ALARMS: star.alarms(),
        specs.FACT_ALARM_EVENTS: star.table(specs.FACT_ALARM_EVENTS),
    }

    def count_rows_by_key(child: TableSpec, key_column: str) -> DataFrame:
        if (child, key_column) == (RAW_EVENTS, OBJECT_ID):
            return (
                star.activity().groupBy(OBJECT_ID).agg(F.sum("events").alias("count"))
            )
        return tables[child].groupBy(key_column).count()

    def check_foreign_key(
        child: TableSpec, parent: TableSpec, key_column: str
    ) -> DataFrame:
        # A union needs only one aggregation; a join would first have to deduplicate the parent keys.
        all_keys = union_all(
            [
                count_rows_by_key(child, key_column),
                tables[parent].select(key_column, lit(True).alias("matched")),
            ]
        )
        key_stats = all_keys.groupBy(key_column).agg(
            F.sum("count").alias("count"), F.max("matched").alias("matched")
        )
        is_dangling = col(key_column).isNotNull() & col("matched").isNull()
        return key_stats.agg(
            lit(child.name).alias("child_table"),
            lit(parent.name).alias("parent_table"),
            sum_if(lit(True), "count").alias("child_rows"),
            sum_if(col(key_column).isNull(), "count").alias("null_refs"),
            sum_if(is_dangling, "count").alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_keys"),
        )

    return union_all(check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def alarm_time_order(star: StarSchema) -> DataFrame:
    """Return one row per alarm and violated timestamp ordering rule, with the discrepancy in seconds."""

    def build_violation(
        rule_name: str, is_violated: Column, seconds_off: Column
    ) -> Column:
        return when(
            is_violated,
            struct(lit(rule_name).alias("rule_name"), seconds_off.alias("seconds_off")),
        )

    violations = [
        build_violation(
            rule_name, col(end) < col(start), seconds_between(col(end), col(start))
        )
        for rule_name, (start, end) in TIME_ORDER_RULES.items()
    ]
    is_missing_dispatch = col("arrived_at").isNotNull() & col("dispatched_at").isNull()
    violations.append(
        build_violation(
            "arrived_without_dispatch", is_missing_dispatch, lit(None).cast("bigint")
        )
    )
    return (
        star.alarms()
        .select("alarm_id", inline(array(*violations)))
        .dropna(subset="rule_name")
    )


def late_events(star: StarSchema, tolerance_seconds: int = 60) -> DataFrame:
    """Find events timestamped over ``tolerance_seconds`` before the previous event received from the same object."""
    events = star.object_events().select("event_id", OBJECT_ID, "dttm")
    lagged_events = with_lag(
        events, [OBJECT_ID], ["event_id"], ["event_id", "dttm"]
    ).select(
        *events.columns,
        "previous_event_id",
        seconds_between(col("dttm"), col("previous_dttm")).alias("seconds_back"),
    )
    return lagged_events.filter(col("seconds_back") > tolerance_seconds)


def repeated_signals(star: StarSchema) -> DataFrame:
    """Find duplicate signals stored under different event ids, which inflate all event counts."""
    grouped_signals = star.object_events().groupBy(OBJECT_ID, "dttm", "mess_low")
    signal_counts = grouped_signals.agg(
        F.min("event_id").alias("first_event_id"), count("*").alias("copies")
    )
    return signal_counts.filter(col("copies") > 1)


def links_against_time(star: StarSchema, within_seconds: int = 300) -> DataFrame:
    """Count each alarm's linked events, its object's events within ``within_seconds``, and the overlap.

    To avoid a range join, the nearby count is computed as the difference between the object's running
    event counts at the end and start of the alarm's time window.
    """
    events = star.object_events().select("event_id", OBJECT_ID, "dttm")
    alarms = star.object_alarms().select(
        "alarm_id", col(OBJECT_ID).alias("alarmed"), "created"
    )
    start = col("created") - seconds(within_seconds)
    end = col("created") + seconds(within_seconds)

    # On equal timestamps, window starts (-1) sort before events (0) and window ends (1) sort after them.
    window_bounds = stack(lit(2), start, lit(-1), end, lit(1)).alias("dttm", "side")
    timeline = union_all(
        [
            events.select(
                col("event_id").alias("id"), OBJECT_ID, "dttm", lit(0).alias("side")
            ),
            alarms.select(
                col("alarm_id").alias("id"),
                col("alarmed").alias(OBJECT_ID),
                window_bounds,
            ),
        ]
    )
    is_event = col("side") == 0
    timeline = materialize(timeline, "event_timeline")
    running_counts = with_preceding_sum(
        timeline, [OBJECT_ID], ["dttm", "side", "id"], is_event.cast("int"), "so_far"
    )
    signed_counts = running_counts.filter(~is_event).select(
        col("id").alias("alarm_id"), (col("side") * col("so_far")).alias("nearby")
    )

    # is_near is null for events with a sentinel object id, which excludes them from the linked count.
    event_object_id = col(OBJECT_ID)
    is_near = when(
        ~is_sentinel(event_object_id),
        (event_object_id == col("alarmed")) & col("dttm").between(start, end),
    )
    linked_events = star.linked_events().join(alarms, "alarm_id")
    return (
        union_all(
            [signed_counts, linked_events.select("alarm_id", is_near.alias("is_near"))]
        )
        .groupBy("alarm_id")
        .agg(
            count("is_near").alias("linked_events"),
            F.sum("nearby").alias("nearby_events"),
            count_if("is_near").alias("linked_nearby"),
        )
    )


def unhandled_signals(star: StarSchema) -> DataFrame:
    """Find alarm signals not linked to any alarm, with the object's open alarm count at the time.

    To avoid a range join, the count is a running total of the object's opened minus closed alarms. It is
    null for signals with a sentinel object id.
    """
    alarm_codes = [
        row.mess_low
        for row in star.signal_types("is_alarm").filter("is_alarm").collect()
    ]
    linked_event_ids = (
        star.links()
        .join(star.alarms(), "alarm_id", "left_semi")
        .select("event_id")
        .distinct()
    )
    unlinked_signals = (
        star.events()
        .filter(col("mess_low").isin(alarm_codes))
        .join(linked_event_ids, "event_id", "left_anti")
    )
    alarms = star.object_alarms().filter(col("closed_at") > col("created"))

    # On equal timestamps, alarm closes (-1) and opens (1) sort before signals (2).
    state_changes = stack(lit(2), "created", lit(1), "closed_at", lit(-1)).alias(
        "dttm", "side"
    )
    timeline = union_all(
        [
            unlinked_signals.select(
                col("event_id").alias("id"),
                OBJECT_ID,
                "dttm",
                lit(2).alias("side"),
                "mess_low",
            ),
            alarms.select(col("alarm_id").alias("id"), OBJECT_ID, state_changes),
        ]
    )
    is_signal = col("side") == 2
    timeline = materialize(timeline, "signal_timeline")
    delta = when(~is_signal, col("side"))
    signals_with_counts = with_preceding_sum(
        timeline, [OBJECT_ID], ["dttm", "side", "id"], delta, "open"
    ).filter(is_signal)
    open_alarms = when(~is_sentinel(col(OBJECT_ID)), col("open")).alias("open_alarms")
    return signals_with_counts.select(
        col("id").alias("event_id"), OBJECT_ID, "dttm", "mess_low", open_alarms
    )
