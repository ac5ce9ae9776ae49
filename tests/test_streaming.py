"""Streaming tables converge to the same result regardless of file order, batch size and restarts."""

from __future__ import annotations

import os
import random
import threading
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from tests.support import (
    ARM,
    DISARM,
    append_source_file,
    alarm,
    at,
    make_event,
    executed_plan,
    get_input_files,
    rows,
    write_source,
)
from watchdesk.sources.files import ParquetSource
from watchdesk.streaming import live as live_tables
from watchdesk.streaming.alerts import EventBursts, GroupOutages
from watchdesk.streaming.boards import HourlyCounts, ObjectStates
from watchdesk.streaming.ingest import ArrivingEvents, ExtractedEvents
from watchdesk.streaming.links import BLOCK_BITS, AlarmMatches
from watchdesk.warehouse.table import Table

STREAMED_TABLES = ("event_data", "event_feed", "alarm", "alarm_event")

REFERENCE_QUERIES = {
    ArrivingEvents: "raw_events",
    ExtractedEvents: "upserted_events",
    HourlyCounts: "hourly_event_counts",
    ObjectStates: "object_states",
    EventBursts: "event_bursts",
    GroupOutages: "group_outages",
    AlarmMatches: "alarm_matches",
}


def inject_failure_before_merge_recorded(patch):
    original_set_property = Table.set_property

    def failing_set_property(table, name, value):
        if name.endswith(".merged"):
            raise ConnectionError
        original_set_property(table, name, value)

    patch.setattr(Table, "set_property", failing_set_property)


def test_late_event_merges_sessions_across_months_after_partial_commit(
    spark, warehouse, tmp_path, monkeypatch
):
    initial_events = [
        make_event(event_id, "2019-01-31 23:55") for event_id in range(4)
    ] + [make_event(event_id, "2019-02-01 00:05") for event_id in range(4, 8)]
    job = EventBursts(
        ParquetSource(spark, write_source(tmp_path, event_data=initial_events)),
        warehouse,
    )
    assert job.catch_up().isEmpty()

    append_source_file(
        tmp_path,
        "event_data",
        [make_event(8, "2019-01-31 23:50"), make_event(9, "2019-02-01 00:00")],
    )
    original_sql = spark.sql

    def fail_on_february(statement):
        if "201902) SET LOCATION" in statement:
            raise ConnectionError
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", fail_on_february)
        job.catch_up()
    bursts = rows(job.catch_up(), "started_at", "ended_at", "events")
    assert bursts == [(at("2019-01-31 23:50"), at("2019-02-01 00:05"), 10)]


def test_each_file_is_loaded_and_quarantined_once_regardless_of_mtime(
    spark, warehouse, tmp_path
):
    initial_events = [
        make_event(1, "2031-01-01"),
        make_event(2, "2019-01-01", code=None),
        make_event(3, "2016-01-01", code=None),
    ]
    job = ArrivingEvents(
        ParquetSource(spark, write_source(tmp_path, event_data=initial_events)),
        warehouse,
    )
    job.catch_up()
    os.utime(
        append_source_file(tmp_path, "event_data", [make_event(4, "2017-01-01")]),
        (1e9, 1e9),
    )

    stop = threading.Event()
    threading.Timer(3, stop.set).start()
    assert rows(job.follow(0.1, stop), "event_id") == [(1,), (4,)]
    rejected_df = spark.read.parquet(warehouse.quarantine.folder("streamed_event_data"))
    assert rows(rejected_df, "eventid", "broken_rule") == [(2, "messlow is missing")]
    assert not list(
        Path(warehouse.location.removeprefix("file:"), "streams").rglob("*.parquet")
    )


def list_data_files(warehouse) -> set[Path]:
    return set(Path(warehouse.location.removeprefix("file:")).rglob("*.parquet"))


def test_partial_aggregation_uses_bounded_worker_memory(spark, monkeypatch):
    signals_df = spark.range(800_000).selectExpr(
        "md5(string(id)) AS object", "1L AS events", "id"
    )
    batches = signals_df.toArrow().to_batches(10_000)
    monkeypatch.setattr(type(signals_df), "mapInArrow", lambda _, func, schema: func)
    aggregate_batches = live_tables._aggregate_within_partitions(
        signals_df, ["object"], {"events": "sum", "id": "last"}, ["id"]
    )
    baseline_bytes = pa.total_allocated_bytes()
    batch_stats = [
        (len(batch), pa.total_allocated_bytes() - baseline_bytes)
        for batch in aggregate_batches(iter(batches))
    ]
    assert sum(row_count for row_count, _ in batch_stats) == 800_000
    assert max(allocated_bytes for _, allocated_bytes in batch_stats) < 24 << 20


@pytest.mark.usefixtures("tiny_tasks")
def test_late_disarm_in_another_batch_sets_guard_state(
    spark, warehouse, tmp_path, set_conf
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    pings = [make_event(event_id, "2019-01-03") for event_id in range(1, 300)]
    events = [
        make_event(0, "2019-01-01", code=ARM),
        *pings,
        make_event(300, "2019-01-02", code=DISARM),
    ]
    job = ObjectStates(
        ParquetSource(spark, write_source(tmp_path, event_data=events)), warehouse
    )
    assert rows(job.catch_up(), "events", "guard_state") == [(301, "disarmed")]


def test_session_merge_keeps_partition_size_bounded(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_tables, "ROWS_PER_TASK", 1000, raising=False)
    job = EventBursts(ParquetSource(spark, write_source(tmp_path)), warehouse)
    timestamp_expr = "TIMESTAMP_NTZ '2019-01-10' + INTERVAL '1' HOUR * (id % 4)"
    columns = (
        "string(id DIV 4) AS object_id_anon",
        f"{timestamp_expr} AS started_at",
        f"{timestamp_expr} AS ended_at",
        "1 AS events",
    )
    sessions_df = job.combine(
        job.spec.conform(spark.range(40_000).selectExpr(*columns))
    )
    partition_sizes = [
        size for _, size in sessions_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 1500


def test_late_event_merges_bursts_spanning_full_months(spark, warehouse, tmp_path):
    events = [
        make_event(event_id, at("2018-12-31 22:00") + timedelta(minutes=5 * event_id))
        for event_id in range(27_000)
    ]
    job = EventBursts(
        ParquetSource(
            spark, write_source(tmp_path, event_data=events[:-20] + events[-19:])
        ),
        warehouse,
    )
    assert rows(job.catch_up(), "events") == [(19,), (26_980,)]
    append_source_file(tmp_path, "event_data", [events[-20]])
    assert rows(job.catch_up(), "started_at", "events") == [
        (at("2018-12-31 22:00"), 27_000)
    ]


def test_appending_new_ids_adds_no_shuffle_on_read(spark, warehouse, tmp_path):
    initial_events = [make_event(1, "2019-01-01"), make_event(9, "2019-01-01")]
    job = ArrivingEvents(
        ParquetSource(spark, write_source(tmp_path, event_data=initial_events)),
        warehouse,
    )
    files_before = get_input_files(job.catch_up())
    append_source_file(tmp_path, "event_data", [make_event(5, "2019-01-02")])
    result_df = job.catch_up()
    assert files_before < get_input_files(
        result_df
    ) and "Exchange" not in executed_plan(result_df)


def test_late_link_reads_only_matching_block_partitions(spark, warehouse, tmp_path):
    ids = [block << BLOCK_BITS for block in range(3)]
    events = [make_event(event_id, "2019-01-01") for event_id in ids]
    alarms = [alarm(alarm_id, "2019-01-01") for alarm_id in ids]
    source_dir = write_source(
        tmp_path, event_data=events, alarm=alarms, alarm_event=[(ids[2], ids[2])]
    )
    job = AlarmMatches(ParquetSource(spark, source_dir), warehouse)
    job.catch_up()

    # Corrupt the other blocks so that the test fails if they are not pruned.
    other_block_files = [
        file
        for file in list_data_files(warehouse)
        if file.parent.name in ("block=1", "block=2")
    ]
    for file in other_block_files:
        file.write_bytes(bytes(file.stat().st_size))
    append_source_file(tmp_path, "alarm_event", [(0, 0)])
    assert len(other_block_files) == 6 and rows(
        job.catch_up(), "alarm_id", "event_id"
    ) == [(0, 0), (ids[2], ids[2])]
