"""Data quality checks on the raw source tables, with no year filter applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    getbit,
    inline,
    lit,
    max_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from watchdesk.functions.aggregates import bitmap_bit_mask, bitmap_word_index
from watchdesk.functions.keys import OBJECT_ID, line_object_id
from watchdesk.functions.times import month_key
from watchdesk.operators.sequences import with_last_preceding_value, with_lag
from watchdesk.plans import dimensions, facts
from watchdesk.runtime import materialize, union_all
from watchdesk.sources import dumps
from watchdesk.sources.schemas import Source

LOAD_RULES = {
    "defobj": dimensions.CARD_RULES,
    "mess": dimensions.EVENT_TYPE_RULES,
    "event_data": facts.EVENT_RULES,
    "alarm": facts.ALARM_RULES,
    "alarm_event": facts.LINK_RULES,
}


def count_schema_violations(source: Source) -> DataFrame:
    """Count missing and out-of-range values per column using the load's validation rules, in one scan per table."""

    def count_table_violations(table: str) -> DataFrame:
        rule_metrics = [
            struct(
                lit(table).alias("source_table"),
                lit(rule.column).alias("column_name"),
                count("*").alias("rows_checked"),
                count_if(rule.missing()).alias("null_values"),
                count_if(rule.out_of_range()).alias("out_of_range"),
            )
            for rule in LOAD_RULES[table]
        ]
        return (
            source.table(table)
            .agg(array(*rule_metrics).alias("findings"))
            .select(inline("findings"))
        )

    return union_all(map(count_table_violations, LOAD_RULES))


def find_event_id_gaps(source: Source) -> DataFrame:
    """Find id ranges missing from the archive and count the ids in each that later extracts delivered."""
    boundaries = materialize(_find_id_boundaries(source), "id_landmarks")
    event_id = col("eventid")
    with_gap_start = with_last_preceding_value(
        boundaries, [], ["eventid"], when(col("ends_run"), event_id + 1), "gap_start"
    )

    # A gap extends from the end of one run to the start of the next and includes the recovered ids in between.
    gaps = (
        with_gap_start.filter(col("starts_run") | col("recovered"))
        .groupBy("gap_start")
        .agg(
            F.max(when(col("starts_run"), event_id - 1)).alias("gap_end"),
            count_if("recovered").alias("recovered_ids"),
        )
        .withColumn("missing_ids", col("gap_end") - col("gap_start") + 1)
    )
    return gaps.filter(col("missing_ids") > 0).select(
        "gap_start", "gap_end", "missing_ids", "recovered_ids"
    )


def _find_id_boundaries(source: Source) -> DataFrame:
    """Return the first and last id of each consecutive archived run, plus feed-only ids below the archive's maximum.

    Ids are packed into 64-bit bitmap words before the shuffle. Runs are split at word boundaries, which only
    adds zero-length gaps.
    """
    archive = source.table("event_data")
    feed = source.table("event_feed")
    feed = feed.filter(col("eventid") < archive.agg(F.max("eventid")).scalar())
    word_index = bitmap_word_index("eventid")
    bit_mask = bitmap_bit_mask("eventid")
    id_bits = union_all(
        [
            archive.select(word_index, bit_mask.alias("archived")),
            feed.select(word_index, bit_mask.alias("extracted")),
        ]
    )
    bitmaps = (
        id_bits.groupBy("word")
        .agg(*(bit_or(name).alias(name) for name in ("archived", "extracted")))
        .fillna(0)
    )

    archived_bits = col("archived")
    masks = {
        "starts_run": archived_bits.bitwiseAND(
            bitwise_not(shiftleft(archived_bits, 1))
        ),
        "ends_run": archived_bits.bitwiseAND(
            bitwise_not(shiftrightunsigned(archived_bits, 1))
        ),
        "recovered": col("extracted").bitwiseAND(bitwise_not(archived_bits)),
    }
    unpacked = bitmaps.withColumn("place", explode(sequence(lit(0), lit(63)))).select(
        (shiftleft("word", 6) + col("place")).alias("eventid"),
        *((getbit(mask, "place") == 1).alias(name) for name, mask in masks.items()),
    )
    return unpacked.filter(" OR ".join(masks))


def reconcile_feed(source: Source) -> DataFrame:
    """Classify the latest version of each extracted event as new, late, same, moved (to another month) or edited.

    An incremental load by id picks up only the new events.
    """
    payload = struct("dttm", "grp", "mdm", "messlow")
    archive = source.table("event_data").select("eventid", payload.alias("archived"))
    versions_by_event = source.table("event_feed").distinct().groupBy("eventid")
    latest_versions = versions_by_event.agg(
        F.max("extracted_at").alias("extracted_at"),
        count("*").alias("versions"),
        max_by(payload, "extracted_at").alias("extracted"),
    )
    not_archived = col("archived").isNull()
    change_kind = (
        when(
            not_archived & (col("eventid") < archive.agg(F.max("eventid")).scalar()),
            "late",
        )
        .when(not_archived, "new")
        .when(col("archived") == col("extracted"), "same")
        .when(
            month_key(col("archived.dttm")) != month_key(col("extracted.dttm")), "moved"
        )
        .otherwise("edited")
    )
    # Extracts contain recent events, so filtering on their minimum id excludes most archive files.
    recent_archive = archive.filter(
        col("eventid") >= source.table("event_feed").agg(F.min("eventid")).scalar()
    )
    return latest_versions.join(recent_archive, "eventid", "left").select(
        col("eventid").alias("event_id"),
        "extracted_at",
        "versions",
        change_kind.alias("change_kind"),
    )


def diff_card_snapshots(source: Source) -> DataFrame:
    """Return the cards added or removed in each dump relative to the previous dump.

    Upserts never delete cards, so removals are visible only here. A malformed line with a parsable key still
    marks its card as present. A possibly truncated key can suppress a change but never produces one.
    """
    grouped_lines = dumps.extract_line_keys(source.table("defobj_dump")).groupBy(
        line_object_id(), "dumped_at"
    )
    snapshot_keys = materialize(
        grouped_lines.agg(F.max("key_is_whole").alias("is_sure")), "dumped_cards"
    )
    snapshot_times = materialize(
        snapshot_keys.select("dumped_at").distinct(), "dump_times"
    )
    snapshot_pairs = with_lag(snapshot_times, [], ["dumped_at"], ["dumped_at"]).dropna()

    current_keys = snapshot_keys.join(snapshot_pairs, "dumped_at").withColumn(
        "change_kind", lit("appeared")
    )
    previous_keys = snapshot_keys.withColumnRenamed(
        "dumped_at", "previous_dumped_at"
    ).join(snapshot_pairs, "previous_dumped_at")
    grouped_keys = current_keys.unionByName(
        previous_keys.withColumn("change_kind", lit("vanished"))
    ).groupBy(OBJECT_ID, "dumped_at")
    is_change = (count("*") == 1) & F.max("is_sure")
    flagged_keys = grouped_keys.agg(
        F.max("change_kind").alias("change_kind"), is_change.alias("is_change")
    )
    return flagged_keys.filter("is_change").drop("is_change")
