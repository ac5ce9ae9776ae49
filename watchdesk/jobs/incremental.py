"""Incremental loads of rows with ids above the maximum stored id, the *watermark*.

These loads are cheap, but miss updates and late-arriving rows with lower ids; ``reload`` handles those.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from watchdesk.functions.times import MONTH_KEY, local_time_literal
from watchdesk.jobs import load
from watchdesk.jobs.maintenance import compute_monthly_metrics
from watchdesk.operators.versions import latest
from watchdesk.plans import dimensions, facts
from watchdesk.plans.star import SourceStarSchema
from watchdesk.privacy.masking import MaskingFunction, with_standard_masks
from watchdesk.runtime import (
    ScratchSpace,
    require_settings,
    run_concurrently,
    union_all,
)
from watchdesk.sources.schemas import Source, require_columns
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import (
    FACT_ALARM_EVENTS,
    LOADED_AT,
    RAW_ALARMS,
    RAW_EVENTS,
)
from watchdesk.warehouse.table import Table

PENDING_WATERMARK_PROPERTY = "open_mark"
LAST_WATERMARK_PROPERTY = "last_mark"
_EMPTY_WATERMARK = "none"


@dataclass(frozen=True)
class Watermark:
    """The maximum id stored before a load, if any, and whether the load resumes an interrupted one."""

    greatest_id: int | None
    resumed: bool

    def above(self, df: DataFrame, id_column: str) -> DataFrame:
        """Filter to rows above the watermark, using a literal bound to allow predicate pushdown."""
        return (
            df
            if self.greatest_id is None
            else df.filter(col(id_column) > self.greatest_id)
        )

    def add(self, table: Table, df: DataFrame) -> set[int]:
        """Write rows above the watermark, deduplicating on resume as the interrupted load may have written some."""
        return table.append_distinct(df) if self.resumed else table.insert(df)


@contextmanager
def held_mark(table: Table) -> Iterator[Watermark]:
    """Yield the watermark, saving it as a pending table property until the load succeeds.

    An interrupted load may have written higher ids but not lower ones, so the next load must
    resume from the pending watermark rather than the new maximum id.
    """
    if pending_watermark := table.get_property(PENDING_WATERMARK_PROPERTY):
        watermark = Watermark(
            None if pending_watermark == _EMPTY_WATERMARK else int(pending_watermark),
            resumed=True,
        )
    else:
        watermark = Watermark(_get_max_id(table), resumed=False)
        table.set_property(
            PENDING_WATERMARK_PROPERTY,
            (
                _EMPTY_WATERMARK
                if watermark.greatest_id is None
                else watermark.greatest_id
            ),
        )
    yield watermark
    table.set_property(LAST_WATERMARK_PROPERTY, watermark.greatest_id)
    table.set_property(PENDING_WATERMARK_PROPERTY, None)


def _get_max_id(table: Table) -> int | None:
    """Return the maximum stored id, scanning from the last watermark first so file statistics can skip older files."""
    key = col(*table.spec.key)
    if last_watermark := table.get_property(LAST_WATERMARK_PROPERTY):
        (max_id,) = (
            table.stored().filter(key >= int(last_watermark)).agg(F.max(key)).first()
        )
        if max_id is not None:
            return max_id
    return table.stored().agg(F.max(key)).first()[0]


def sync(
    source: Source,
    warehouse: Warehouse,
    first_year: int,
    loaded_at: datetime,
    masks: MaskingFunction = with_standard_masks,
) -> DataFrame:
    """Run the nightly sync: upsert dimensions and append facts above their watermarks from the live source tables.

    Returns, per table and month, the watermark used and the row counts before, after and with this load time.
    """
    require_settings(
        source=source, warehouse=warehouse, first_year=first_year, loaded_at=loaded_at
    )
    require_columns(source, [*load.MAIN_SOURCES.values(), *load.LOOKUP_SOURCES])
    warehouse.create()
    before_df = compute_monthly_metrics(warehouse, count("*").alias("rows_before"))

    star = SourceStarSchema(source, first_year, loaded_at, masks)
    run_concurrently(
        warehouse.spark,
        [partial(load.load_table, star, warehouse, spec) for spec in load.DIMENSIONS],
    )
    event_watermark = _append_new_events(
        source, warehouse, first_year, loaded_at, "event_data"
    )
    with held_mark(warehouse.table(RAW_ALARMS)) as alarm_watermark:
        alarms = facts.alarms(
            alarm_watermark.above(source.table("alarm"), "alarmid"),
            first_year,
            loaded_at,
        )
        warehouse.deliver(
            "alarm", alarms, partial(alarm_watermark.add, warehouse.table(RAW_ALARMS))
        )
        source_links_df = alarm_watermark.above(source.table("alarm_event"), "alarmid")
        if alarm_watermark.greatest_id is None:
            links = facts.build_links_from_first_alarm(
                source_links_df, alarms.accepted, loaded_at
            )
        else:
            links = facts.links(source_links_df, loaded_at)
        # A link can be written before its alarm, so even one above the watermark may already have a stored version.
        warehouse.deliver(
            "alarm_event", links, warehouse.table(FACT_ALARM_EVENTS).append_distinct
        )

    table_name = col("table_name")
    synced_count = count_if(col(LOADED_AT) == local_time_literal(loaded_at))
    watermark_id = when(table_name == RAW_EVENTS.name, event_watermark.greatest_id)
    watermark_id = watermark_id.when(
        table_name.isin(RAW_ALARMS.name, FACT_ALARM_EVENTS.name),
        alarm_watermark.greatest_id,
    )
    after_df = compute_monthly_metrics(
        warehouse, count("*").alias("rows_after"), synced_count.alias("rows_synced")
    )
    grouped = union_all([before_df, after_df]).groupBy(
        table_name, MONTH_KEY, watermark_id.cast("bigint").alias("id_mark")
    )
    count_columns = ["rows_before", "rows_after", "rows_synced"]
    return grouped.agg(
        *(F.sum(column).alias(column) for column in count_columns)
    ).fillna(0, count_columns)


def load_new_events(
    source: Source,
    warehouse: Warehouse,
    first_year: int,
    loaded_at: datetime,
    source_table: str = "event_feed",
) -> DataFrame:
    """Append and return events above the watermark, from the feed (latest version of each) or ``event_data``."""
    watermark = _append_new_events(
        source, warehouse, first_year, loaded_at, source_table
    )
    return watermark.above(warehouse.table(RAW_EVENTS).read(), "event_id")


def _append_new_events(
    source: Source,
    warehouse: Warehouse,
    first_year: int,
    loaded_at: datetime,
    source_table: str,
) -> Watermark:
    table = warehouse.create_table(RAW_EVENTS)
    with held_mark(table) as watermark, ScratchSpace(warehouse.spark) as scratch:
        source_events_df = watermark.above(source.table(source_table), "eventid")
        if "extracted_at" in source_events_df.columns:
            source_events_df = scratch.keep(
                latest(source_events_df, ["eventid"], ["extracted_at"]), "new_events"
            )
        events = facts.events(
            source_events_df, first_year, local_time_literal(loaded_at)
        )
        flagged_events = events.then(facts.with_object_ref, dimensions.card_ids(source))
        warehouse.deliver(source_table, flagged_events, partial(watermark.add, table))
    return watermark


def load_new_alarms(
    source: Source, warehouse: Warehouse, first_year: int, loaded_at: datetime
) -> DataFrame:
    """Append alarms above the watermark and their links, and return the alarms with their link counts."""
    alarm_table = warehouse.create_table(RAW_ALARMS)
    link_table = warehouse.create_table(FACT_ALARM_EVENTS)
    with held_mark(alarm_table) as watermark:
        alarms = facts.alarms(
            watermark.above(source.table("alarm"), "alarmid"), first_year, loaded_at
        )
        links = facts.links(
            watermark.above(source.table("alarm_event"), "alarmid"), loaded_at
        )
        # A link can be written before its alarm, so one above the watermark is not necessarily new.
        stored_links_df = watermark.above(link_table.stored(), "alarm_id")
        new_links = links.then(
            lambda df: df.join(
                stored_links_df, list(FACT_ALARM_EVENTS.key), "left_anti"
            )
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    warehouse.deliver,
                    "alarm",
                    alarms,
                    partial(watermark.add, alarm_table),
                ),
                partial(warehouse.deliver, "alarm_event", new_links, link_table.insert),
            ],
        )

    link_counts_df = (
        watermark.above(link_table.read(), "alarm_id")
        .groupBy("alarm_id")
        .agg(count("*").alias("links"))
    )
    new_alarms_df = (
        watermark.above(alarm_table.read(), "alarm_id")
        .join(link_counts_df, "alarm_id", "left")
        .fillna({"links": 0})
    )
    return new_alarms_df.select(
        "alarm_id", "object_id_anon", "created", "closed_at", "result_code", "links"
    )
