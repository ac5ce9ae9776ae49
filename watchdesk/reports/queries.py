"""Report queries that run directly on a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchdesk.plans.star import build_archive_star
from watchdesk.reports import alarms, desk, events, objects, states


def events_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all events enriched with masked object attributes and the event type."""
    return events.enriched(build_archive_star(spark, source_dir))


def event_alarm_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of events that led to an alarm, per month and category."""
    return events.alarm_conversion(build_archive_star(spark, source_dir))


def event_volume_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up event volume and active object counts by month and category, including the grand total."""
    return events.volume_rollup(build_archive_star(spark, source_dir))


def outage_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the radio link and mains power outage intervals for each object."""
    return states.outages(build_archive_star(spark, source_dir))


def object_day_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days on which an object's event count far exceeded its trailing four-week baseline."""
    return events.day_anomalies(build_archive_star(spark, source_dir))


def monthly_service_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute armed time, radio link downtime and mains downtime in seconds, per object and month."""
    return states.monthly_service_time(build_archive_star(spark, source_dir))


def alarms_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all alarms enriched with masked object attributes, outcome, handling time and first signal."""
    return alarms.enriched(build_archive_star(spark, source_dir))


def alarm_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count alarms per outcome."""
    return alarms.outcomes(build_archive_star(spark, source_dir))


def top_alarm_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten objects per month by number of alarms that needed no crew."""
    return alarms.top_objects(build_archive_star(spark, source_dir))


def repeat_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return alarms raised within a day of the same object's previous alarm."""
    return alarms.repeats(build_archive_star(spark, source_dir))


def guard_state_at_alarm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the object's guard state at the time of each alarm."""
    return states.guard_state_at_alarms(build_archive_star(spark, source_dir))


def alarm_event_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ordered signal codes for each alarm."""
    return alarms.timelines(build_archive_star(spark, source_dir))


def alarm_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly crew dispatch, crew arrival and alarm resolution times."""
    return desk.response_times(build_archive_star(spark, source_dir))


def alarm_load_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count alarms and dispatches by weekday and hour."""
    return desk.load_by_hour(build_archive_star(spark, source_dir))


def daily_alarm_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count alarms per calendar day, with a weekly average and the prior-year count."""
    return desk.daily_trend(build_archive_star(spark, source_dir))


def open_alarm_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the peak number of concurrently open alarms per day."""
    return desk.open_peaks(build_archive_star(spark, source_dir))


def objects_by_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count objects per settlement."""
    return objects.by_settlement(build_archive_star(spark, source_dir))


def object_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count objects by card age as of the end of the archive."""
    return objects.age_profile(build_archive_star(spark, source_dir))


def client_contract_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the object count and contract date range for each client."""
    return objects.contract_profile(build_archive_star(spark, source_dir))


def hardware_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute radio link losses and alarms per object by hardware model."""
    return objects.hardware_reliability(build_archive_star(spark, source_dir))


def silent_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return guarded objects with no events in the last 30 days of the archive."""
    return objects.silent(build_archive_star(spark, source_dir))
