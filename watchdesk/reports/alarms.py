"""Alarm-level reports covering context, linked signals and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
)

from watchdesk.functions.keys import OBJECT_ID
from watchdesk.functions.times import DAY_SECONDS, MONTH_KEY, seconds_between
from watchdesk.operators.sequences import with_preceding_sum, with_lag
from watchdesk.plans.star import StarSchema
from watchdesk.runtime import materialize
from watchdesk.warehouse.specs import DIM_EVENT_TYPES, DIM_OUTCOMES

SIGNALS_PER_PIECE = 10_000


def enriched(star: StarSchema) -> DataFrame:
    """Build the denormalized dashboard view of alarms with masked object, outcome, handling time and first signal."""
    signals_by_alarm = star.linked_events().groupBy("alarm_id")
    signal_stats = signals_by_alarm.agg(
        count("*").alias("linked_events"),
        F.min(struct("dttm", "event_id", "mess_low")).alias("first"),
    )
    # Event types are keyed by a one-byte code, so the table is small enough to broadcast.
    event_types = broadcast(
        star.table(DIM_EVENT_TYPES).select("mess_low", "alarm_mess")
    )
    return (
        star.alarms()
        .join(
            signal_stats.select(
                "alarm_id", "linked_events", "first.event_id", "first.mess_low"
            ),
            "alarm_id",
            "left",
        )
        .join(
            star.measured_objects("object_name", "address", "client_id"),
            OBJECT_ID,
            "left",
        )
        .join(star.table(DIM_OUTCOMES), "result_code", "left")
        .join(event_types, "mess_low", "left")
        .select(
            *(
                "alarm_id",
                "created",
                OBJECT_ID,
                "result_code",
                "object_name",
                "address",
                "client_id",
            ),
            "result_description",
            seconds_between(col("created"), col("closed_at")).alias("handling_seconds"),
            col("dispatched_at").isNotNull().alias("was_dispatched"),
            coalesce("linked_events", lit(0)).alias("linked_events"),
            col("event_id").alias("first_event_id"),
            col("alarm_mess").alias("first_message"),
        )
    )


def outcomes(star: StarSchema) -> DataFrame:
    """Count alarms per outcome, including null result codes and codes without a description."""
    counts = star.alarms().groupBy("result_code").agg(count("*").alias("alarms"))
    with_descriptions = counts.join(star.table(DIM_OUTCOMES), "result_code", "left")
    return with_descriptions.select("result_code", "result_description", "alarms")


def top_objects(star: StarSchema, places: int = 10) -> DataFrame:
    """Return each month's top objects by undispatched alarm count, as candidates for maintenance."""
    is_undispatched = col("dispatched_at").isNull() & col("arrived_at").isNull()
    rank_window = Window.partitionBy(MONTH_KEY).orderBy(desc("undispatched"), OBJECT_ID)
    return (
        star.object_alarms()
        .groupBy(MONTH_KEY, OBJECT_ID)
        .agg(
            count_if(is_undispatched).alias("undispatched"), count("*").alias("alarms")
        )
        .filter(col("undispatched") > 0)
        .select(
            MONTH_KEY,
            row_number().over(rank_window).alias("rank_no"),
            OBJECT_ID,
            "undispatched",
            "alarms",
        )
        .filter(col("rank_no") <= places)
    )


def repeats(star: StarSchema, within_seconds: int = DAY_SECONDS) -> DataFrame:
    """Find alarms raised within ``within_seconds`` of the object's previous alarm, with that alarm's outcome."""
    alarms = star.object_alarms().select(
        "alarm_id", OBJECT_ID, "created", "result_code"
    )
    lagged_alarms = with_lag(
        alarms,
        [OBJECT_ID],
        ["created", "alarm_id"],
        ["alarm_id", "result_code", "created"],
    ).select(
        "alarm_id",
        OBJECT_ID,
        "previous_alarm_id",
        "previous_result_code",
        seconds_between(col("previous_created"), col("created")).alias("gap_seconds"),
    )
    return lagged_alarms.filter(col("gap_seconds") <= within_seconds)


def timelines(star: StarSchema) -> DataFrame:
    """Return each alarm's signal codes in chronological order, as a path such as ``10>42>2``.

    To handle skew, paths are built in fixed-size chunks and then concatenated. A very large alarm is sorted
    across many tasks, however close its timestamps are, and only the chunk strings are merged in one task.
    """

    def concat_ordered(text: Column, order_by: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(order_by, text.alias("text")))).getField(
                "text"
            ),
            ">",
        )

    signals = materialize(
        star.linked_events().select("alarm_id", "dttm", "event_id", "mess_low"),
        "alarm_signals",
    )
    chunks = (
        with_preceding_sum(
            signals, ["alarm_id"], ["dttm", "event_id"], lit(1), "earlier"
        )
        .groupBy("alarm_id", floor(col("earlier") / SIGNALS_PER_PIECE).alias("piece"))
        .agg(
            count("*").alias("signals"),
            F.min("dttm").alias("first_dttm"),
            F.max("dttm").alias("last_dttm"),
            concat_ordered(col("mess_low").cast("string"), "earlier").alias(
                "code_path"
            ),
        )
    )
    paths = chunks.groupBy("alarm_id").agg(
        F.sum("signals").alias("signals"),
        F.min("first_dttm").alias("first_dttm"),
        F.max("last_dttm").alias("last_dttm"),
        concat_ordered(col("code_path"), "piece").alias("code_path"),
    )
    return (
        star.alarms()
        .select("alarm_id")
        .join(paths, "alarm_id", "left")
        .fillna({"signals": 0})
    )
