"""The three fact tables: events, alarms and the links between them.

Rows outside the load period are silently *skipped*; rows inside it that fail validation
are *rejected*. The event and alarm transformations also support streaming DataFrames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    find_in_set,
    lit,
    substr,
    substring,
)

from watchdesk.functions.coercion import MAX_CODE
from watchdesk.functions.keys import OBJECT_ID, row_object_id
from watchdesk.functions.times import (
    floor_time,
    local_time_literal,
    month_key,
    is_in_or_after_year,
)
from watchdesk.operators.joins import flag_membership
from watchdesk.operators.validation import Rule, ValidationResult, validate_rows
from watchdesk.warehouse.specs import LOADED_AT

# The archive is loaded from this year onward, and its end time is used as the load timestamp.
FIRST_YEAR = 2017
ARCHIVE_END = datetime(2020, 1, 1)

# Packed ids take five bytes each, so this limit keeps the broadcast within about 100 MB.
MAX_BROADCAST_CARDS = 20_000_000

EVENT_RULES = (Rule("dttm"), Rule("messlow", MAX_CODE))
ALARM_RULES = (Rule("created"), Rule("processed"))
LINK_RULES = (Rule("eventid"), Rule("alarmid"))


def validate_events(signals: DataFrame, first_year: int) -> ValidationResult:
    """Validate source events in the load period, keeping the source schema."""
    return validate_rows(
        signals.filter(is_in_or_after_year(col("dttm"), first_year)), EVENT_RULES
    )


def events(signals: DataFrame, first_year: int, loaded_at: Column) -> ValidationResult:
    """Build ``raw_events`` rows from the event table or its extracts, without ``has_object_ref``."""
    validation = validate_events(signals, first_year)
    events_df = validation.accepted.select(
        row_object_id(), *event_columns(), loaded_at.alias(LOADED_AT)
    )
    return ValidationResult(events_df, validation.rejected)


def event_columns() -> list[Column]:
    """Return the id, time, code and month columns of a valid source event, with warehouse names and types."""
    return [
        col("eventid").alias("event_id"),
        floor_time(col("dttm")).alias("dttm"),
        col("messlow").try_cast("smallint").alias("mess_low"),
        month_key(col("dttm")),
    ]


def with_object_ref(rows: DataFrame, card_ids: DataFrame) -> DataFrame:
    """Set ``has_object_ref``. Orphan events, which have no matching card, are flagged but kept.

    Ids with the same four-digit prefix are packed into one row, so millions of card ids can be broadcast
    and the events are not shuffled. Above ``MAX_BROADCAST_CARDS``, this falls back to a shuffle join.
    """
    if card_ids.count() > MAX_BROADCAST_CARDS:
        return flag_membership(rows, card_ids, OBJECT_ID, "has_object_ref")
    prefix = substring(OBJECT_ID, 1, 4)
    suffix = substr(OBJECT_ID, lit(5))
    packed_ids_df = card_ids.groupBy(prefix.alias("_head")).agg(
        array_join(collect_set(suffix), ",").alias("_tails")
    )
    has_card = coalesce(find_in_set(suffix, col("_tails")) > 0, lit(False))
    joined_df = rows.join(broadcast(packed_ids_df), prefix == col("_head"), "left")
    return joined_df.select(
        OBJECT_ID,
        *rows.drop(OBJECT_ID, "has_object_ref").columns,
        has_card.alias("has_object_ref"),
    )


def alarms(
    source_alarms: DataFrame, first_year: int, loaded_at: datetime
) -> ValidationResult:
    """Build ``raw_alarms`` rows. Out-of-order timestamps are not corrected; the quality checks report them."""
    validation = validate_rows(
        source_alarms.filter(is_in_or_after_year(col("created"), first_year)),
        ALARM_RULES,
    )
    source_alarms = validation.accepted
    for column in ("created", "processed", "sent", "arrived"):
        source_alarms = source_alarms.withColumn(column, floor_time(col(column)))
    alarms_df = source_alarms.select(
        col("alarmid").alias("alarm_id"),
        row_object_id(),
        "created",
        col("processed").alias("closed_at"),
        col("sent").alias("dispatched_at"),
        col("arrived").alias("arrived_at"),
        col("result").alias("result_code"),
        local_time_literal(loaded_at).alias(LOADED_AT),
        month_key(col("created")),
    )
    return ValidationResult(alarms_df, validation.rejected)


def links(source_links: DataFrame, loaded_at: datetime) -> ValidationResult:
    """Build deduplicated ``fact_alarm_events`` rows, without checking that the event and alarm exist."""
    validation = validate_rows(
        source_links.filter(col("alarmid").isNotNull()), LINK_RULES
    )
    links_df = (
        select_link_keys(validation.accepted)
        .distinct()
        .withColumn(LOADED_AT, local_time_literal(loaded_at))
    )
    return ValidationResult(links_df, validation.rejected)


def build_links_from_first_alarm(
    source_links: DataFrame, loaded_alarms: DataFrame, loaded_at: datetime
) -> ValidationResult:
    """Build ``links`` from the minimum loaded alarm id onward; the result is empty if no alarms are loaded.

    The id is collected first because only a literal bound is pushed down to files and databases.
    """
    min_alarm_id = loaded_alarms.agg(F.min("alarm_id")).first()[0]
    return links(source_links.filter(col("alarmid") >= lit(min_alarm_id)), loaded_at)


def select_link_keys(source_links: DataFrame) -> DataFrame:
    """Select links where both ids are non-null, using warehouse column names. Duplicates are kept."""
    non_null_df = source_links.filter(
        col("eventid").isNotNull() & col("alarmid").isNotNull()
    )
    return non_null_df.select(
        col("eventid").alias("event_id"), col("alarmid").alias("alarm_id")
    )
