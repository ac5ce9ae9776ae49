"""Join alarms to their events when alarms, links and events arrive on separate streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
)

from watchdesk.functions.times import seconds_between
from watchdesk.plans import facts
from watchdesk.runtime import ScratchSpace, union_all
from watchdesk.streaming.live import DELIVERY, LandingZone, LiveTable
from watchdesk.warehouse.specs import Field, TableSpec

# Retained rows are partitioned by blocks of consecutive ids. Block numbers wrap to cap the partitions per delivery.
BLOCK_BITS, BLOCKS = 20, 4096

_JOIN_KEY_BY_STREAM = {"alarms": "alarm_id", "events": "event_id"}
_PAIR_KEY = list(_JOIN_KEY_BY_STREAM.values())


class AlarmMatches(LiveTable):
    """Appends each alarm-event pair exactly once, as soon as its alarm, event and link have all arrived.

    The delay between the three is unbounded, so landed rows are retained as the job's state. Each link is
    stored twice, once per join key, and a delivery scans only the block partitions that contain its ids.
    """

    name = "alarm_matches"
    keeps_landed = True
    landed_by = ("filed_by", "block")
    spec = TableSpec(
        "alarm_event_matches",
        (
            Field("alarm_id", "bigint"),
            Field("event_id", "bigint"),
            Field("created", "timestamp_ntz"),
            Field("dttm", "timestamp_ntz"),
            Field("mess_low", "smallint"),
            Field("lag_seconds", "bigint"),
        ),
    )

    def streams(self) -> dict[str, DataFrame]:
        alarms = facts.alarms(
            self.source.stream("alarm"), self.first_year, self.lookups.loaded_at
        ).accepted
        return {
            "links": _index_by_id_block(
                facts.select_link_keys(self.source.stream("alarm_event")), *_PAIR_KEY
            ),
            "alarms": _index_by_id_block(
                alarms.select("alarm_id", "created"), "alarm_id"
            ),
            "events": _index_by_id_block(
                self.event_stream().select("event_id", "dttm", "mess_low"), "event_id"
            ),
        }

    def merge(self, landing_zone: LandingZone) -> None:
        with ScratchSpace(self.warehouse.spark) as scratch:
            pairs = matches = scratch.keep(_find_affected_pairs(landing_zone), "pairs")
            for stream, key in _JOIN_KEY_BY_STREAM.items():
                joined = matches.join(
                    _prune_to_recent_blocks(landing_zone.landed[stream], pairs, key),
                    key,
                )
                matches = joined.withColumn(
                    "whole_in", greatest("whole_in", DELIVERY)
                ).drop(DELIVERY)
            matches = matches.filter(col("whole_in") > landing_zone.merged)
            if landing_zone.resumed:
                matches = matches.join(
                    self.table.read().join(pairs, _PAIR_KEY, "left_semi"),
                    _PAIR_KEY,
                    "left_anti",
                )
            lag = seconds_between(col("dttm"), col("created"))
            self.table.insert(
                matches.withColumn("lag_seconds", lag).select(*self.spec.columns)
            )


def _find_affected_pairs(landing_zone: LandingZone) -> DataFrame:
    """Return pairs with a new link, alarm or event. ``whole_in`` is the delivery that first linked each pair."""
    new_links = landing_zone.new("links").filter(col("filed_by") == "alarm_id")
    link_dfs = [new_links]
    if landing_zone.merged:
        link_dfs.append(
            _prune_to_recent_blocks(
                landing_zone.old("links"), new_links, "alarm_id"
            ).join(new_links, _PAIR_KEY, "left_semi")
        )
        for stream, key in _JOIN_KEY_BY_STREAM.items():
            new_df = landing_zone.new(stream)
            link_dfs.append(
                _prune_to_recent_blocks(landing_zone.old("links"), new_df, key).join(
                    new_df, key, "left_semi"
                )
            )
    return (
        union_all(link_dfs).groupBy(*_PAIR_KEY).agg(F.min(DELIVERY).alias("whole_in"))
    )


def _block(key: str) -> Column:
    return pmod(shiftright(key, BLOCK_BITS), lit(BLOCKS)).cast("int").alias("block")


def _index_by_id_block(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        "*",
        inline(
            array(*(struct(lit(key).alias("filed_by"), _block(key)) for key in keys))
        ),
    )


def _prune_to_recent_blocks(
    history_df: DataFrame, recent_df: DataFrame, key: str
) -> DataFrame:
    block_ids = [
        row.block for row in recent_df.select(_block(key)).distinct().collect()
    ]
    return history_df.filter(
        (col("filed_by") == key) & col("block").isin(block_ids)
    ).drop("filed_by", "block")
