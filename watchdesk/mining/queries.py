"""Entry points that run the data mining queries on a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchdesk.mining import groups, patterns, sketches
from watchdesk.plans.star import build_archive_star
from watchdesk.sources.files import ParquetSource
from watchdesk.warehouse.database import Warehouse


def incident_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each alarm to a cluster of alarms that share events."""
    return groups.incidents(build_archive_star(spark, source_dir))


def client_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each client to a group of clients that share contract numbers."""
    return groups.clients(ParquetSource(spark, source_dir))


def frequent_alarm_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sets of event types that frequently co-occur within an alarm."""
    return patterns.frequent_code_sets(build_archive_star(spark, source_dir))


def alarm_precursor_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each event type by how closely it tends to precede an alarm signal."""
    return patterns.precursor_scores(build_archive_star(spark, source_dir))


def approx_active_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct active objects per day and over the trailing 30 days."""
    daily_sketches = sketches.store_daily_sketches(
        build_archive_star(spark, source_dir), Warehouse.in_scratch(spark)
    )
    return sketches.estimate_active_objects(daily_sketches)


def approx_signal_gap_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of the time to an object's next signal by event type, for setting supervision timeouts."""
    return sketches.signal_gap_quantiles(build_archive_star(spark, source_dir))


def approx_heavy_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each month's heavy hitters among (object, event type) pairs."""
    return sketches.heavy_senders(build_archive_star(spark, source_dir))
