"""Entry points that train the models on a directory of Parquet extracts and save them to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchdesk.models import forecast, segments
from watchdesk.models.predictions import DispatchModel, HandlingTimeModel, OutcomeModel
from watchdesk.plans.star import build_archive_star
from watchdesk.runtime import scratch_folder


def predict_dispatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the crew dispatch probability for each alarm from 2019 onward, training on earlier alarms."""
    return DispatchModel().fit_and_score(
        build_archive_star(spark, source_dir), scratch_folder(spark, "dispatch_model")
    )


def predict_alarm_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the outcome code for each alarm from 2019 onward, training on earlier alarms."""
    return OutcomeModel().fit_and_score(
        build_archive_star(spark, source_dir), scratch_folder(spark, "outcome_model")
    )


def predict_handling_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the time to close each alarm from 2019 onward, training on earlier alarms."""
    return HandlingTimeModel().fit_and_score(
        build_archive_star(spark, source_dir), scratch_folder(spark, "handling_model")
    )


def cluster_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster objects into four segments by their distribution of event categories."""
    return segments.cluster_objects(
        build_archive_star(spark, source_dir), scratch_folder(spark, "cluster_profiles")
    )


def forecast_daily_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return predicted and actual daily event counts per category for the archive's last four weeks."""
    return forecast.daily_events(build_archive_star(spark, source_dir))
