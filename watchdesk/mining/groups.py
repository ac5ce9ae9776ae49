"""Group alarms by shared events and clients by shared contracts, using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim

from watchdesk.operators.components import group_by_shared_value
from watchdesk.plans.star import StarSchema
from watchdesk.sources.schemas import Source

# Placeholders for a missing contract number on an object card: empty, or the abbreviation for "without number".
MISSING_CONTRACT_VALUES = ("", "б/н")


def incidents(star: StarSchema) -> DataFrame:
    """Cluster alarms that share events, directly or transitively, so a reopened incident counts once."""
    alarms = star.alarms().select("alarm_id")
    links = star.links().join(alarms, "alarm_id", "left_semi")
    aggregations = F.min("alarm_id").alias("cluster_id"), count("*").alias(
        "cluster_alarms"
    )
    return group_by_shared_value(alarms, links, "alarm_id", "event_id", *aggregations)


def clients(source: Source) -> DataFrame:
    """Merge client IDs that share contract numbers, directly or transitively, into customer groups."""
    cards = source.table("defobj").select(
        col("kodorg").alias("client_id"), trim("ndog").alias("contract")
    )
    cards = cards.dropna(subset="client_id")
    contracts = cards.filter(~col("contract").isin(*MISSING_CONTRACT_VALUES)).distinct()
    aggregations = (
        F.min("client_id").alias("group_id"),
        count("*").alias("group_clients"),
        F.sum("count").alias("group_cards"),
    )
    groups = group_by_shared_value(
        cards.groupBy("client_id").count(),
        contracts,
        "client_id",
        "contract",
        *aggregations,
    )
    return groups.drop("count")
