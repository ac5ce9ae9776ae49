"""Streaming alerts for per-object event bursts and simultaneous link losses within a radio group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from watchdesk.functions.keys import OBJECT_ID, has_object_key
from watchdesk.functions.times import (
    MONTH_KEY,
    add_months,
    floor_time,
    month_key,
    seconds,
)
from watchdesk.plans import facts
from watchdesk.plans.vocabulary import LINK_LOST
from watchdesk.streaming.live import DELIVERY, LiveAggregate, estimate_partition_count
from watchdesk.warehouse.specs import Field, TableSpec

_RUN_FIELDS = (
    Field(OBJECT_ID, "string"),
    Field("started_at", "timestamp_ntz"),
    Field("ended_at", "timestamp_ntz"),
    Field("events", "bigint"),
)
_GROUP_WINDOW_FIELDS = (Field("grp", "bigint"), Field("window_start", "timestamp_ntz"))


class EventBursts(LiveAggregate):
    """Detects bursts: runs of at least ``min_events`` events from one object, with gaps of at most ``gap_seconds``.

    Events are sessionized into runs. A late event can merge any two runs, so all runs are stored, split at month
    boundaries. Bursts are built from the few ``notable`` runs, which reach ``min_events`` or touch a month boundary.
    These are clustered in the files, so scans skip the rest. Only months a delivery could affect are recomputed.
    """

    name = "event_bursts"
    spec = TableSpec(
        "event_runs",
        (*_RUN_FIELDS, Field("notable", "boolean"), Field(DELIVERY, "int")),
        key=("notable", OBJECT_ID, "started_at"),
        month_of="started_at",
    )
    bursts = TableSpec("event_bursts", _RUN_FIELDS, month_of="started_at")
    lot_key = (OBJECT_ID, "slot")
    lot_measures = {"started_at": "min", "ended_at": "max", "events": "sum"}
    gap_seconds = 300
    min_events = 10

    def partials(self) -> DataFrame:
        event_time = col("dttm")
        events = self.event_stream(objects_only=True)
        runs = events.select(
            OBJECT_ID,
            event_time.alias("started_at"),
            event_time.alias("ended_at"),
            lit(1).alias("events"),
        )
        return self._with_slot(runs)

    def combine(self, partials: DataFrame) -> DataFrame:
        num_partitions = estimate_partition_count(partials)
        repartitioned = self._with_slot(partials).repartition(
            num_partitions, OBJECT_ID, "slot"
        )
        # Pre-aggregating by slot caps each object at a few thousand rows per month, regardless of event volume.
        slot_runs = _merge_runs(repartitioned, OBJECT_ID, MONTH_KEY, "slot")
        runs = self._join_close_runs(
            slot_runs.repartition(num_partitions, OBJECT_ID, MONTH_KEY),
            OBJECT_ID,
            MONTH_KEY,
        )
        gap = seconds(self.gap_seconds)
        near_month_boundary = month_key(col("started_at") - gap) != month_key(
            col("ended_at") + gap
        )
        return runs.withColumn(
            "notable", (col("events") >= self.min_events) | near_month_boundary
        )

    def publish(self, months: set[int]) -> None:
        bursts_table = self.warehouse.create_table(self.bursts)
        affected_months = self._within_reach(months)
        merged_runs = self._join_close_runs(
            self.table.read(self._within_reach(affected_months)).filter("notable"),
            OBJECT_ID,
        )
        bursts = self.bursts.conform(
            merged_runs.filter(col("events") >= self.min_events)
        )
        if adjacent_months := affected_months - months:
            recomputed = bursts.filter(bursts_table.month.isin(*adjacent_months))
            existing = bursts_table.read(adjacent_months)
            months = months | bursts_table.months_in(
                recomputed.exceptAll(existing).union(existing.exceptAll(recomputed))
            )
        bursts_table.rewrite(months, bursts.filter(bursts_table.month.isin(*months)))

    def read(self) -> DataFrame:
        return self.warehouse.create_table(self.bursts).read().drop(MONTH_KEY)

    def _with_slot(self, runs: DataFrame) -> DataFrame:
        """Add ``slot``, a time bucket of ``gap_seconds``. Runs that start in the same slot always merge."""
        return runs.withColumn("slot", floor_time(col("started_at"), self.gap_seconds))

    def _within_reach(self, months: set[int]) -> set[int]:
        """Expand ``months`` to adjacent months that could share a burst, continuing past any spanned by one run."""
        gap = seconds(self.gap_seconds)
        month_col = col(MONTH_KEY)
        spans_month = (month_key(col("started_at") - gap) < month_col) & (
            month_key(col("ended_at") + gap) > month_col
        )
        visited, frontier, stored_months = set(months), months, self.table.months()
        while adjacent := {
            add_months(month, offset) for month in frontier for offset in (-1, 1)
        } & (stored_months - visited):
            visited |= adjacent
            frontier = self.table.months_in(
                self.table.read(adjacent).filter(col("notable") & spans_month)
            )
        return visited

    def _join_close_runs(self, runs: DataFrame, *group_keys: str) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy("started_at")
        max_prior_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = runs.withColumn(
            "after_pause", col("started_at") > max_prior_end + seconds(self.gap_seconds)
        )
        run_no = count_if("after_pause").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return _merge_runs(
            flagged.withColumn("run_no", run_no), *group_keys, "run_no"
        ).drop("run_no")


def _merge_runs(runs: DataFrame, *group_keys: str) -> DataFrame:
    return runs.groupBy(*group_keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
    )


class GroupOutages(LiveAggregate):
    """Detects sliding windows in which at least ``min_cells`` cells of a radio group lost their link.

    This suggests a shared fault or jamming. Losses are stored per window and cell, which keeps the
    distinct count exact across deliveries.
    """

    name = "group_outages"
    spec = TableSpec(
        "cell_link_losses",
        (
            *_GROUP_WINDOW_FIELDS,
            Field("mdm", "bigint"),
            Field("losses", "bigint"),
            Field(DELIVERY, "int"),
        ),
        key=("window_start", "grp", "mdm"),
        month_of="window_start",
    )
    alerts = TableSpec(
        "group_outages",
        (*_GROUP_WINDOW_FIELDS, Field("cells", "bigint"), Field("losses", "bigint")),
        month_of="window_start",
    )
    lot_key = ("grp", "window_start", "mdm")
    lot_measures = {"losses": "sum"}
    window, slide = "10 minutes", "5 minutes"
    min_cells = 5

    def partials(self) -> DataFrame:
        valid_events = facts.validate_events(
            self.source.stream("event_data"), self.first_year
        ).accepted
        loss_codes = self.lookups.codes_worded(LINK_LOST)[LINK_LOST]
        losses = valid_events.filter(has_object_key() & col("messlow").isin(loss_codes))
        window_start = F.window("dttm", self.window, self.slide).start
        return losses.select(
            "grp", window_start.alias("window_start"), "mdm", lit(1).alias("losses")
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        repartitioned = partials.repartition(
            estimate_partition_count(partials), *self.lot_key
        )
        return repartitioned.groupBy(*self.lot_key).agg(F.sum("losses").alias("losses"))

    def publish(self, months: set[int]) -> None:
        per_window = self.table.read(months).groupBy("grp", "window_start")
        window_counts = per_window.agg(
            count("*").alias("cells"), F.sum("losses").alias("losses")
        )
        self.warehouse.create_table(self.alerts).replace(
            window_counts.filter(col("cells") >= self.min_cells)
        )

    def read(self) -> DataFrame:
        return self.warehouse.create_table(self.alerts).read().drop(MONTH_KEY)
