"""Entry points that run each streaming job once, from a folder of Parquet extracts into a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchdesk.sources.files import ParquetSource
from watchdesk.streaming.alerts import EventBursts, GroupOutages
from watchdesk.streaming.boards import HourlyCounts, ObjectStates
from watchdesk.streaming.ingest import ArrivingEvents, ExtractedEvents
from watchdesk.streaming.links import AlarmMatches
from watchdesk.streaming.live import LiveTable
from watchdesk.warehouse.database import Warehouse


def stream_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each incoming event file exactly once into the month-partitioned event table."""
    return _run_until_caught_up(ArrivingEvents, spark, source_dir)


def stream_upsert_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert overlapping, duplicate and corrected extracts into the event table."""
    return _run_until_caught_up(ExtractedEvents, spark, source_dir)


def stream_hourly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain hourly signal counts per event category."""
    return _run_until_caught_up(HourlyCounts, spark, source_dir)


def stream_object_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track each object's latest signal and whether it is armed."""
    return _run_until_caught_up(ObjectStates, spark, source_dir)


def stream_event_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect long bursts of closely spaced signals, which indicate chattering objects."""
    return _run_until_caught_up(EventBursts, spark, source_dir)


def stream_group_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain outage alerts for radio groups in which many cells lose connectivity together."""
    return _run_until_caught_up(GroupOutages, spark, source_dir)


def stream_alarm_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join alarms to their events as alarms, links and events arrive on three streams."""
    return _run_until_caught_up(AlarmMatches, spark, source_dir)


def _run_until_caught_up(
    job_class: type[LiveTable], spark: SparkSession, source_dir: str
) -> DataFrame:
    return job_class(
        ParquetSource(spark, source_dir), Warehouse.in_scratch(spark)
    ).catch_up()
