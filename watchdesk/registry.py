"""Registry of the reports, queries, models and live tables exposed by the CLI."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchdesk.mining import groups, patterns, sketches
from watchdesk.models import forecast
from watchdesk.models.predictions import DispatchModel, HandlingTimeModel, OutcomeModel
from watchdesk.privacy import audits
from watchdesk.quality import star_checks
from watchdesk.reports import alarms, desk, events, objects, states
from watchdesk.streaming.alerts import EventBursts, GroupOutages
from watchdesk.streaming.boards import HourlyCounts, ObjectStates
from watchdesk.streaming.ingest import ArrivingEvents, ExtractedEvents
from watchdesk.streaming.links import AlarmMatches

QUERY_PACKAGES = (
    "jobs",
    "sources",
    "privacy",
    "quality",
    "reports",
    "mining",
    "models",
    "streaming",
)

LIVE_TABLES = {
    job.name: job
    for job in (
        ArrivingEvents,
        ExtractedEvents,
        HourlyCounts,
        ObjectStates,
        EventBursts,
        GroupOutages,
        AlarmMatches,
    )
}

ALARM_MODELS = {
    "dispatch": DispatchModel(),
    "outcome": OutcomeModel(),
    "handling_time": HandlingTimeModel(),
}

# Reports that require only a ``StarSchema``, keyed by the name of the matching source directory query.
# All other parameters have defaults.
STAR_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "events_enriched": events.enriched,
    "event_alarm_conversion": events.alarm_conversion,
    "event_volume_rollup": events.volume_rollup,
    "outage_intervals": states.outages,
    "monthly_service_time": states.monthly_service_time,
    "object_day_anomalies": events.day_anomalies,
    "alarms_enriched": alarms.enriched,
    "alarm_outcomes": alarms.outcomes,
    "top_alarm_objects": alarms.top_objects,
    "repeat_alarms": alarms.repeats,
    "guard_state_at_alarm": states.guard_state_at_alarms,
    "alarm_event_timeline": alarms.timelines,
    "alarm_response_times": desk.response_times,
    "alarm_load_by_hour": desk.load_by_hour,
    "daily_alarm_trend": desk.daily_trend,
    "open_alarm_peaks": desk.open_peaks,
    "objects_by_settlement": objects.by_settlement,
    "object_age_profile": objects.age_profile,
    "client_contract_profile": objects.contract_profile,
    "hardware_reliability": objects.hardware_reliability,
    "silent_objects": objects.silent,
    "dq_orphan_events": star_checks.orphan_events,
    "dq_orphan_keys": star_checks.orphan_keys,
    "dq_alarm_fill_rates": star_checks.alarm_fill_rates,
    "dq_dangling_references": star_checks.dangling_references,
    "dq_alarm_time_order": star_checks.alarm_time_order,
    "dq_late_events": star_checks.late_events,
    "dq_repeated_signals": star_checks.repeated_signals,
    "dq_links_against_time": star_checks.links_against_time,
    "unhandled_alarm_signals": star_checks.unhandled_signals,
    "audit_mask_leaks": audits.mask_leaks,
    "audit_anonymity_groups": audits.anonymity_groups,
    "incident_clusters": groups.incidents,
    "frequent_alarm_patterns": patterns.frequent_code_sets,
    "alarm_precursor_scores": patterns.precursor_scores,
    "approx_signal_gap_quantiles": sketches.signal_gap_quantiles,
    "approx_heavy_senders": sketches.heavy_senders,
    "forecast_daily_events": forecast.daily_events,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules by name; each takes a session and a source directory."""
    modules = [
        importlib.import_module(f"watchdesk.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
