"""Tests for the physical plan properties that determine whether a query scales to large inputs."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    LOOKUPS,
    alarm,
    assert_same_rows,
    card,
    make_event,
    executed_plan,
    rows,
    write_source,
)
from watchdesk import runtime
from watchdesk.jobs.load import load_star_schema
from watchdesk.operators import similarity
from watchdesk.plans import facts
from watchdesk.plans.star import StoredStarSchema, build_archive_star
from watchdesk.quality.queries import duplicate_object_cards
from watchdesk.registry import STAR_REPORTS
from watchdesk.reports import queries
from watchdesk.runtime import CHECKPOINT_DIR_KEY, scratch_folder
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import RAW_EVENTS

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython"
)


@pytest.fixture(scope="module")
def stars(spark, tmp_path_factory):
    """Return source and warehouse star schemas over the same data, including event types the dimension rejects."""
    tables = generate_edge_case_tables() | {
        "mess_cat": [*LOOKUPS["mess_cat"], (400, "Прочее")]
    }
    source_star = build_archive_star(
        spark, write_source(tmp_path_factory.mktemp("loaded"), **tables)
    )
    warehouse = Warehouse.in_scratch(spark)
    load_star_schema(source_star, warehouse)
    return source_star, StoredStarSchema(warehouse)


@pytest.mark.parametrize("name", STAR_REPORTS)
def test_warehouse_report_matches_source_without_cross_joins_or_python_udfs(
    stars, name
):
    source_df, warehouse_df = map(STAR_REPORTS[name], stars)
    assert warehouse_df.dtypes == source_df.dtypes
    assert_same_rows(warehouse_df.collect(), source_df.collect())
    assert not UNSCALABLE_OPERATORS.search(
        executed_plan(source_df) + executed_plan(warehouse_df)
    )


def find_file_scan(plan, table):
    return next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    scan = find_file_scan(
        executed_plan(build_archive_star(spark, awkward_dir).object_events([3, 4])),
        "event_data",
    )
    for pushed_filter in (
        "GreaterThanOrEqual(dttm,2017-01-01T00:00)",
        "Not(EqualTo(grp,0))",
        "In(messlow, [",
    ):
        assert pushed_filter in scan

    plan = executed_plan(queries.event_alarm_conversion(spark, awkward_dir))
    assert (
        "ReadSchema: struct<eventid:bigint,dttm:timestamp_ntz,messlow:bigint>"
        in find_file_scan(plan, "event_data")
    )
    assert "sha2" not in plan


@pytest.mark.parametrize(
    "query",
    [queries.object_day_anomalies, queries.event_volume_rollup, queries.repeat_alarms],
)
def test_key_is_hashed_once(spark, awkward_dir, query):
    assert executed_plan(query(spark, awkward_dir)).count("sha2(") == 1


def test_event_flags_match_for_broadcast_and_shuffle_joins(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [(1, i) for i in range(4000)] + [(0, 5), (None, 1)]
    cards = [card(*key) for key in keys[::2]] * 2
    events = [make_event(i, "2019-01-01", key) for i, key in enumerate(keys)]
    star = build_archive_star(
        spark, write_source(tmp_path, defobj=cards, event_data=events)
    )
    expected = [(i, i % 2 == 0) for i in range(len(keys))]

    assert rows(star.table(RAW_EVENTS), "event_id", "has_object_ref") == expected
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin", executed_plan(star.table(RAW_EVENTS))
    )
    monkeypatch.setattr(facts, "MAX_BROADCAST_CARDS", 10)
    assert rows(star.table(RAW_EVENTS), "event_id", "has_object_ref") == expected
    assert "Broadcast" not in executed_plan(star.table(RAW_EVENTS))


def test_long_open_alarms_are_not_exploded_into_daily_rows(spark, tmp_path):
    alarms = [alarm(i, f"2017-01-{i:02}", seconds=10**9) for i in range(1, 30)] + [
        alarm(99, "2031-01-01")
    ]
    peaks_df = queries.open_alarm_peaks(spark, write_source(tmp_path, alarm=alarms))
    assert rows(peaks_df, "peak_open") == [(count,) for count in range(1, 31)]
    assert spark.read.parquet(*peaks_df.inputFiles()).count() == 2 * 29 + 1
    assert "sequence(" not in executed_plan(peaks_df)


@pytest.mark.usefixtures("tiny_tasks")
def test_signals_with_same_timestamp_are_aggregated_in_chunks(spark, tmp_path):
    events = [make_event(i, "2019-01-01", code=i) for i in range(200)]
    links = [(i, 1) for i in range(200)]
    source_dir = write_source(
        tmp_path, alarm=[alarm(1, "2019-01-01")], event_data=events, alarm_event=links
    )
    timeline_df = queries.alarm_event_timeline(spark, source_dir)
    assert rows(timeline_df, "signals", "code_path") == [
        (200, ">".join(map(str, range(200))))
    ]
    assert re.search(
        r"FLOOR\(\(cast\(earlier#\w+ as double\) / 2.0", executed_plan(timeline_df)
    )


def test_duplicate_detection_builds_signatures_only_for_large_blocks_and_cleans_scratch(
    spark, tmp_path, monkeypatch
):
    input_counts = []
    build_signatures = similarity._deletion_signatures
    monkeypatch.setattr(
        similarity,
        "_deletion_signatures",
        lambda texts_df: input_counts.append(texts_df.count())
        or build_signatures(texts_df),
    )
    monkeypatch.setattr(
        runtime,
        "scratch_folder",
        lambda _, purpose: str(tmp_path / "scratch" / purpose),
    )
    small_block_cards = [
        card(1, i, naimobj=f"Склад {i % 2}", adrobj=f"ул. Мира {i // 2}")
        for i in range(20_000)
    ]
    large_block_cards = [card(2, i, naimobj=chr(0x4E00 + i) * 3) for i in range(300)]

    assert (
        duplicate_object_cards(
            spark,
            write_source(
                tmp_path / "source", defobj=small_block_cards + large_block_cards
            ),
        ).count()
        == 10_000
    )
    assert input_counts == [300]
    assert [folder.name for folder in (tmp_path / "scratch").iterdir()] == [
        "duplicate_cards"
    ]


def test_scratch_folder_requires_shared_storage_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert scratch_folder(
        make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"}), "job"
    ).startswith("hdfs:///shared/job_")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(make_cluster_session({}), "job")
