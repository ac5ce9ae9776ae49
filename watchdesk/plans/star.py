"""The star schema interface for reports, backed by stored tables or derived from the sources on the fly."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from watchdesk.functions.keys import (
    OBJECT_ID,
    has_object_key,
    is_sentinel,
    row_object_id,
)
from watchdesk.functions.times import local_time_literal
from watchdesk.operators.joins import join_dimension
from watchdesk.plans import dimensions, facts
from watchdesk.plans.facts import ARCHIVE_END, FIRST_YEAR
from watchdesk.privacy.masking import MaskingFunction, with_standard_masks
from watchdesk.runtime import materialize
from watchdesk.sources.files import ParquetSource
from watchdesk.sources.schemas import Source
from watchdesk.warehouse import specs
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import TableSpec

_OBJECT_CODES = (OBJECT_ID, "client_id", "kateg_code", "guard_code", "hardware_code")


class StarSchema(ABC):
    """Read access to the six tables and to narrower views that are cheaper to compute."""

    @abstractmethod
    def table(self, spec: TableSpec) -> DataFrame:
        """Return the current rows of one of the six tables, or of ``signal_types``."""

    def events(self) -> DataFrame:
        """Return all events; the ``has_object_ref`` column may be absent."""
        return self.table(specs.RAW_EVENTS)

    def object_events(self, codes: list[int] | None = None) -> DataFrame:
        """Return ``events`` excluding sentinel ids (the desk itself or an unknown sender), optionally filtered by code."""
        events_df = self.events().filter(~is_sentinel(col(OBJECT_ID)))
        return (
            events_df
            if codes is None
            else events_df.filter(col("mess_low").isin(codes))
        )

    def orphan_events(self) -> DataFrame:
        """Return ``object_events`` that have no matching card."""
        return self.object_events().filter(~col("has_object_ref"))

    def activity(self, *group_by: Column | str) -> DataFrame:
        """Partially aggregate the event count (``events``) and latest time (``last_seen``) by id and ``group_by``.

        An id can have several rows for the same ``group_by`` values, so aggregate the result further.
        """
        return self.events().groupBy(OBJECT_ID, *group_by).agg(*_activity_measures())

    def flagged_activity(self) -> DataFrame:
        """Return ``activity`` grouped by ``has_object_ref``."""
        return self.activity("has_object_ref")

    def alarms(self) -> DataFrame:
        """Return all alarms."""
        return self.table(specs.RAW_ALARMS)

    def object_alarms(self) -> DataFrame:
        """Return ``alarms`` excluding sentinel ids."""
        return self.alarms().filter(~is_sentinel(col(OBJECT_ID)))

    def links(self) -> DataFrame:
        """Return ``(event_id, alarm_id)`` pairs, which may include duplicates and dangling references."""
        return self.table(specs.FACT_ALARM_EVENTS).select("event_id", "alarm_id")

    def linked_events(self) -> DataFrame:
        """Return ``events`` with one row per distinct linked ``alarm_id``, whether or not that alarm is loaded."""
        return self.links().distinct().join(self.events(), "event_id")

    def objects(self) -> DataFrame:
        """Return the object dimension."""
        return self.table(specs.DIM_OBJECTS)

    def measured_objects(self, *columns: str) -> DataFrame:
        """Return the id and ``columns`` of ``objects``, with size statistics for planning joins to fact tables."""
        return self.objects().select(OBJECT_ID, *columns)

    def events_with_object(self, *columns: str) -> DataFrame:
        """Return all events with ``has_object_ref`` and the given object columns, which are null if unmatched."""
        return self.table(specs.RAW_EVENTS).join(
            self.measured_objects(*columns), OBJECT_ID, "left"
        )

    def object_codes(self) -> DataFrame:
        """Return the id, client id and code columns of ``objects``, without the text attributes."""
        return self.objects().select(*_OBJECT_CODES)

    def with_signal_type(self, events: DataFrame, *columns: str) -> DataFrame:
        """Add the given event type columns, null for unknown types. One-byte codes limit the broadcast size."""
        return events.join(broadcast(self.signal_types(*columns)), "mess_low", "left")

    def signal_types(self, *columns: str) -> DataFrame:
        """Return ``mess_low`` and ``columns`` for all types with a valid code, including those the dimension rejects."""
        return self.table(specs.SIGNAL_TYPES).select("mess_low", *columns)

    def codes_worded(self, *messages: str) -> dict[str, list[int]]:
        """Map each message text to its event codes, collected as literals to allow predicate pushdown."""
        type_rows = (
            self.signal_types("alarm_mess")
            .filter(col("alarm_mess").isin(*messages))
            .collect()
        )
        return {
            message: [row.mess_low for row in type_rows if row.alarm_mess == message]
            for message in messages
        }


def _activity_measures() -> tuple[Column, Column]:
    return count("*").alias("events"), F.max("dttm").alias("last_seen")


@dataclass(frozen=True)
class StoredStarSchema(StarSchema):
    """A star schema backed by the latest row versions in a loaded warehouse."""

    warehouse: Warehouse

    def table(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.table(spec).read()


@dataclass(frozen=True)
class SourceStarSchema(StarSchema):
    """A star schema computed directly from the source, matching what a load with these settings would write."""

    source: Source
    first_year: int = FIRST_YEAR
    loaded_at: datetime = ARCHIVE_END
    masks: MaskingFunction = with_standard_masks

    def build(self, spec: TableSpec) -> tuple[DataFrame, DataFrame | None]:
        """Return a table's rows and its rejected source rows (``None`` if it has no validation rules)."""
        match spec:
            case specs.DIM_OBJECTS:
                return dimensions.objects(self.source, self.loaded_at, self.masks)
            case specs.DIM_EVENT_TYPES:
                return dimensions.event_types(self.source, self.loaded_at)
            case specs.SIGNAL_TYPES:
                return dimensions.signal_types(self.source, self.loaded_at), None
            case specs.DIM_OUTCOMES:
                return dimensions.build_dim_outcomes(self.source, self.loaded_at), None
            case specs.RAW_EVENTS:
                validation = facts.events(
                    self.source.table("event_data"),
                    self.first_year,
                    local_time_literal(self.loaded_at),
                )
                return validation.then(
                    facts.with_object_ref, dimensions.card_ids(self.source)
                )
            case specs.RAW_ALARMS:
                return facts.alarms(
                    self.source.table("alarm"), self.first_year, self.loaded_at
                )
            case specs.FACT_ALARM_EVENTS:
                return facts.build_links_from_first_alarm(
                    self.source.table("alarm_event"), self.alarms(), self.loaded_at
                )
        raise KeyError(f"{spec.name} is not a table of the star schema")

    def table(self, spec: TableSpec) -> DataFrame:
        df, _ = self.build(spec)
        return df.select(*spec.columns)

    def events(self) -> DataFrame:
        return self._events_of(self.source.table("event_data"))

    def object_events(self, codes: list[int] | None = None) -> DataFrame:
        signals_df = self.source.table("event_data").filter(has_object_key())
        return self._events_of(
            signals_df
            if codes is None
            else signals_df.filter(col("messlow").isin(codes))
        )

    def orphan_events(self) -> DataFrame:
        """Return orphan events, anti-joining on the raw key first to avoid hashing events that match a card."""
        signals_df = self.source.table("event_data").filter(has_object_key())
        unmatched_df = signals_df.join(
            self.source.table("defobj"), ["grp", "mdm"], "left_anti"
        )
        return join_dimension(
            self._events_of(unmatched_df),
            dimensions.card_ids(self.source),
            OBJECT_ID,
            "left_anti",
        )

    def activity(self, *group_by: Column | str) -> DataFrame:
        """Aggregate by the raw key first, so that keys are hashed once per group instead of once per event."""
        grouped = (
            self._accepted_signals()
            .select("grp", "mdm", *facts.event_columns())
            .groupBy("grp", "mdm", *group_by)
        )
        return (
            grouped.agg(*_activity_measures())
            .select(row_object_id(), "*")
            .drop("grp", "mdm")
        )

    def flagged_activity(self) -> DataFrame:
        return facts.with_object_ref(self.activity(), dimensions.card_ids(self.source))

    def object_alarms(self) -> DataFrame:
        alarms_df = self.source.table("alarm").filter(has_object_key())
        return facts.alarms(alarms_df, self.first_year, self.loaded_at).accepted

    def links(self) -> DataFrame:
        return facts.select_link_keys(self.source.table("alarm_event"))

    def linked_events(self) -> DataFrame:
        """Join events to links first, so that only linked events have their keys hashed."""
        linked_df = (
            self.links()
            .distinct()
            .join(self._accepted_signals(), col("event_id") == col("eventid"))
        )
        return linked_df.select("alarm_id", row_object_id(), *facts.event_columns())

    def measured_objects(self, *columns: str) -> DataFrame:
        return materialize(super().measured_objects(*columns), "objects")

    def events_with_object(self, *columns: str) -> DataFrame:
        """Combine the flag and object columns into one lookup table, so that the events are joined only once."""
        card_ids_df = (
            dimensions.card_ids(self.source)
            .distinct()
            .withColumn("has_object_ref", lit(True))
        )
        lookup_df = materialize(
            card_ids_df.join(
                self.objects().select(OBJECT_ID, *columns), OBJECT_ID, "left"
            ),
            "objects",
        )
        return (
            self.events()
            .join(lookup_df, OBJECT_ID, "left")
            .fillna({"has_object_ref": False})
        )

    def object_codes(self) -> DataFrame:
        return dimensions.build_typed_cards(
            self.source, self.loaded_at
        ).accepted.select(*_OBJECT_CODES)

    def signal_types(self, *columns: str) -> DataFrame:
        """Return event types, reading the category table only if ``category_name`` is requested."""
        types_df = dimensions.build_event_types(self.source.table("mess"))
        if "category_name" in columns:
            types_df = dimensions.with_event_category_name(types_df, self.source)
        return types_df.select("mess_low", *columns)

    def _accepted_signals(self) -> DataFrame:
        return facts.validate_events(
            self.source.table("event_data"), self.first_year
        ).accepted

    def _events_of(self, signals: DataFrame) -> DataFrame:
        return facts.events(
            signals, self.first_year, local_time_literal(self.loaded_at)
        ).accepted


def build_archive_star(spark: SparkSession, source_dir: str) -> SourceStarSchema:
    """Build a star schema over a directory of Parquet extracts, using the default archive settings."""
    return SourceStarSchema(ParquetSource(spark, source_dir))
