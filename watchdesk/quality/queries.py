"""Entry points that run the data quality checks on a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchdesk.plans.star import build_archive_star
from watchdesk.quality import duplicates, source_checks, star_checks
from watchdesk.sources.files import ParquetSource


def dq_schema_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count source values that violate the warehouse's not-null and code range constraints."""
    return source_checks.count_schema_violations(ParquetSource(spark, source_dir))


def dq_event_id_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps in the archive's event ids and count the missing ids delivered by later extracts."""
    return source_checks.find_event_id_gaps(ParquetSource(spark, source_dir))


def reconcile_feed_with_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each extracted event by how it differs from the archive."""
    return source_checks.reconcile_feed(ParquetSource(spark, source_dir))


def dump_card_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cards added or removed in each dump."""
    return source_checks.diff_card_snapshots(ParquetSource(spark, source_dir))


def duplicate_object_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find card pairs with the same address and identical or similar names."""
    return duplicates.duplicate_cards(ParquetSource(spark, source_dir))


def dq_orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and share of events with no matching card."""
    return star_checks.orphan_events(build_archive_star(spark, source_dir))


def dq_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find object ids that have events but no matching card."""
    return star_checks.orphan_keys(build_archive_star(spark, source_dir))


def dq_alarm_fill_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the non-null rate of each column in the alarm table."""
    return star_checks.alarm_fill_rates(build_archive_star(spark, source_dir))


def dq_dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and unmatched values for the six foreign keys."""
    return star_checks.dangling_references(build_archive_star(spark, source_dir))


def dq_alarm_time_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find alarms with inconsistent lifecycle timestamps."""
    return star_checks.alarm_time_order(build_archive_star(spark, source_dir))


def dq_late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find events timestamped more than a minute before the previous event received from the same object."""
    return star_checks.late_events(build_archive_star(spark, source_dir))


def dq_repeated_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate signals with the same object, timestamp and type but different event ids."""
    return star_checks.repeated_signals(build_archive_star(spark, source_dir))


def dq_links_against_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each alarm's linked events with its object's events within five minutes of the alarm."""
    return star_checks.links_against_time(build_archive_star(spark, source_dir))


def unhandled_alarm_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find alarm signals not linked to any alarm, with the object's open alarm count at the time."""
    return star_checks.unhandled_signals(build_archive_star(spark, source_dir))
