"""Streaming aggregates for the monitoring dashboards: hourly event counts and the current state of each object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from watchdesk.functions.keys import OBJECT_ID
from watchdesk.functions.times import HOUR_SECONDS, MONTH_KEY, floor_time
from watchdesk.plans.vocabulary import ARMED, DISARMED
from watchdesk.streaming.live import DELIVERY, LiveAggregate, estimate_partition_count
from watchdesk.warehouse.specs import Field, TableSpec

_LAST_SIGNAL_COLUMNS = ("last_dttm", "last_event_id", "last_mess_low")
_LAST_SWITCH_COLUMNS = ("switch_dttm", "switch_event_id", "guard_state")


class HourlyCounts(LiveAggregate):
    """Counts events and alarm signals per hour and event category."""

    name = "counts_per_hour"
    spec = TableSpec(
        "hourly_event_counts",
        (
            Field("hour_start", "timestamp_ntz"),
            Field("category_name", "string"),
            Field("events", "bigint"),
            Field("alarm_signals", "bigint"),
            Field(DELIVERY, "int"),
        ),
        month_of="hour_start",
    )
    lot_key = ("hour_start", "category_name")
    lot_measures = {"events": "sum", "alarm_signals": "sum"}

    def partials(self) -> DataFrame:
        return self.lookups.with_signal_type(
            self.event_stream(), "category_name", "is_alarm"
        ).select(
            floor_time(col("dttm"), HOUR_SECONDS).alias("hour_start"),
            "category_name",
            lit(1).alias("events"),
            when(col("is_alarm"), 1).otherwise(0).alias("alarm_signals"),
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        per_hour = partials.groupBy("hour_start", "category_name")
        return per_hour.agg(
            F.sum("events").alias("events"),
            F.sum("alarm_signals").alias("alarm_signals"),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(DELIVERY, MONTH_KEY)


class ObjectStates(LiveAggregate):
    """Tracks each object's event count, latest event, and guard state from its latest arm or disarm event."""

    name = "object_states"
    spec = TableSpec(
        "object_states",
        (
            Field(OBJECT_ID, "string"),
            Field("events", "bigint"),
            Field("last_dttm", "timestamp_ntz"),
            Field("last_event_id", "bigint"),
            Field("last_mess_low", "smallint"),
            Field("switch_dttm", "timestamp_ntz"),
            Field("switch_event_id", "bigint"),
            Field("guard_state", "string"),
            Field(DELIVERY, "int"),
        ),
        bucket_of=OBJECT_ID,
    )
    lot_key = (OBJECT_ID,)
    # "last" ignores nulls, so only arm and disarm events update the switch columns.
    lot_measures = {"events": "sum"} | dict.fromkeys(
        (*_LAST_SIGNAL_COLUMNS, *_LAST_SWITCH_COLUMNS), "last"
    )
    lot_order = ("last_dttm", "last_event_id")

    def partials(self) -> DataFrame:
        codes = self.lookups.codes_worded(ARMED, DISARMED)
        event_code = col("mess_low")
        guard_state = when(event_code.isin(codes[ARMED]), "armed").when(
            event_code.isin(codes[DISARMED]), "disarmed"
        )
        return self.event_stream(objects_only=True).select(
            OBJECT_ID,
            lit(1).alias("events"),
            col("dttm").alias("last_dttm"),
            col("event_id").alias("last_event_id"),
            col("mess_low").alias("last_mess_low"),
            when(guard_state.isNotNull(), col("dttm")).alias("switch_dttm"),
            when(guard_state.isNotNull(), col("event_id")).alias("switch_event_id"),
            guard_state.alias("guard_state"),
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        # Each object has at most one row per pre-aggregated batch, regardless of event volume.
        repartitioned = partials.repartition(
            estimate_partition_count(partials), OBJECT_ID
        )
        # Nulls sort first, so max picks an arm or disarm event whenever one exists.
        per_object = repartitioned.groupBy(OBJECT_ID).agg(
            F.sum("events").alias("events"),
            F.max(struct(*_LAST_SIGNAL_COLUMNS)).alias("last"),
            F.max(struct(*_LAST_SWITCH_COLUMNS)).alias("switch"),
        )
        return per_object.select(OBJECT_ID, "events", "last.*", "switch.*")

    def read(self) -> DataFrame:
        states = self.table.read().fillna({"guard_state": "unknown"})
        return states.select(
            OBJECT_ID, "events", "last_dttm", "last_mess_low", "guard_state"
        )
