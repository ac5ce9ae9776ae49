"""Publish the standard reports as dashboard tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from watchdesk.plans.star import StoredStarSchema
from watchdesk.reports import alarms, events, objects
from watchdesk.runtime import run_concurrently, union_all
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import TableSpec

# Maps each table name to its report function and fact count column (None if each row is a single fact).
DASHBOARD_REPORTS = {
    "events_enriched": (events.enriched, None),
    "event_alarm_conversion": (events.alarm_conversion, "events"),
    "alarms_enriched": (alarms.enriched, None),
    "alarm_outcomes": (alarms.outcomes, "alarms"),
    "objects_by_settlement": (objects.by_settlement, "objects"),
    "client_contract_profile": (objects.contract_profile, "objects"),
}


def publish_dashboards(warehouse: Warehouse) -> DataFrame:
    """Build each report from the warehouse and overwrite its table; return row and fact counts per report."""
    publish_tasks = [
        partial(_publish_report, warehouse, name) for name in DASHBOARD_REPORTS
    ]
    return union_all(run_concurrently(warehouse.spark, publish_tasks))


def _publish_report(warehouse: Warehouse, name: str) -> DataFrame:
    build_report, fact_count_column = DASHBOARD_REPORTS[name]
    report_df = build_report(StoredStarSchema(warehouse))
    table = warehouse.create_table(TableSpec.like(name, report_df))
    table.replace(report_df)
    fact_count = (
        coalesce(F.sum(fact_count_column), lit(0)) if fact_count_column else count("*")
    )
    return table.read().agg(
        lit(name).alias("report_name"),
        count("*").alias("report_rows"),
        fact_count.alias("facts_covered"),
    )
