"""Streaming ingestion into the month-partitioned event table, which batch jobs also load and maintain."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, localtimestamp

from watchdesk.functions.times import floor_time
from watchdesk.operators.validation import ValidationResult
from watchdesk.operators.versions import latest
from watchdesk.plans import dimensions, facts
from watchdesk.streaming.live import DELIVERY, LandingZone, LiveTable
from watchdesk.warehouse.specs import LOADED_AT, RAW_EVENTS


class _EventLoad(LiveTable):
    spec = RAW_EVENTS
    source_table: str

    @abstractmethod
    def loaded_at(self) -> Column:
        """Return the timestamp expression used to version each source row."""

    def streams(self) -> dict[str, DataFrame]:
        return {"events": self._screened().accepted}

    def rejects(self) -> dict[str, DataFrame]:
        return {self.source_table: self._screened().rejected}

    def _screened(self) -> ValidationResult:
        return facts.events(
            self.source.stream(self.source_table), self.first_year, self.loaded_at()
        )

    def _store(self, events: DataFrame) -> None:
        """Append events idempotently, since another job or an interrupted attempt may have already written them."""
        self.table.append_distinct(
            facts.with_object_ref(
                events.drop(DELIVERY), dimensions.card_ids(self.source)
            )
        )


class ArrivingEvents(_EventLoad):
    """Appends each source event file exactly once, adding a load timestamp."""

    name = "arriving_events"
    source_table = "event_data"

    def loaded_at(self) -> Column:
        return floor_time(localtimestamp())

    def merge(self, landing_zone: LandingZone) -> None:
        self._store(landing_zone.new("events"))


class ExtractedEvents(_EventLoad):
    """Upserts overlapping, duplicate and corrected extracts, using the latest version of each event within its month.

    Versions are appended, so write cost scales with the size of the delivery, not of the partitions it affects.
    """

    name = "extracted_events"
    source_table = "event_feed"

    def loaded_at(self) -> Column:
        return col("extracted_at")

    def merge(self, landing_zone: LandingZone) -> None:
        self._store(
            latest(landing_zone.new("events"), RAW_EVENTS.row_identity, [LOADED_AT])
        )
