"""Tests for warehouse table writes, version merging, failure recovery and file management."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import at, executed_plan, get_input_files, rows
from watchdesk.runtime import create_local_dataframe
from watchdesk.warehouse import reads
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import DIM_OUTCOMES, RAW_EVENTS

JANUARY = "2019-01-10"
FEBRUARY = "2019-02-10"
MARCH = "2019-03-10"


def delivery(spark, *versions):
    """Build a batch of events from ``(event_id, event_time, code, load_day)`` tuples."""
    records = [
        (event_id, "a", at(event_time), code, datetime(2020, 1, load_day))
        for event_id, event_time, code, load_day in versions
    ]
    schema = "event_id bigint, object_id_anon string, dttm timestamp_ntz, mess_low int, loaded_at timestamp_ntz"
    return create_local_dataframe(spark, records, schema)


def read_visible_rows(table):
    return rows(table.read(), "month_key", "event_id", "mess_low")


@pytest.fixture
def events(spark, warehouse):
    table = warehouse.create_table(RAW_EVENTS)
    table.insert(
        delivery(
            spark,
            (2, JANUARY, 0, 2),
            (1, JANUARY, 0, 2),
            (3, FEBRUARY, 0, 2),
            (4, FEBRUARY, 0, 2),
        )
    )
    return table


def test_insert_matches_columns_by_name_and_fills_defaults(spark, warehouse):
    table = warehouse.create_table(RAW_EVENTS)
    table.insert(
        delivery(spark, (1, JANUARY, 7, 1)).select(
            "mess_low", "dttm", "object_id_anon", "event_id"
        )
    )
    (row,) = table.read().collect()
    assert (*row[:5], row.month_key) == (1, "a", at(JANUARY), 7, True, 201901)
    assert abs(row.loaded_at - datetime.now()) < timedelta(days=1)


def test_invalid_batch_leaves_table_unchanged(spark, events):
    rows_before = read_visible_rows(events)
    valid_df = delivery(spark, (9, JANUARY, 0, 1))
    with pytest.raises(ValueError, match="no columns .'grp'"):
        events.insert(valid_df.selectExpr("*", "1 AS grp"))
    with pytest.raises(ValueError, match="needs the columns .'dttm'"):
        events.insert(valid_df.drop("dttm"))
    with pytest.raises(PySparkException, match="mess_low is outside 0..255"):
        events.upsert(delivery(spark, (9, JANUARY, 256, 1)))
    with pytest.raises(PySparkException, match="mess_low is null"):
        events.append(delivery(spark, (9, MARCH, None, 1)))
    assert read_visible_rows(events) == rows_before


@pytest.mark.parametrize("write", ["upsert", "append"])
def test_keeps_latest_version_per_partition_and_last_write_wins_ties(
    spark, events, write
):
    january_files = get_input_files(events.stored([201901]))
    older = (3, FEBRUARY, 1, 1)
    tie = (4, FEBRUARY, 1, 2)
    moved = (1, MARCH, 1, 3)
    new = (5, FEBRUARY, 1, 1)
    for _ in range(2):
        assert getattr(events, write)(delivery(spark, older, tie, moved, new)) == {
            201902,
            201903,
        }
    february_rows = [(201902, 3, 0), (201902, 4, 1), (201902, 5, 1)]
    assert read_visible_rows(events) == [
        (201901, 1, 0),
        (201901, 2, 0),
        *february_rows,
        (201903, 1, 1),
    ]
    assert get_input_files(events.stored([201901])) == january_files


def test_full_partition_upsert_writes_once(spark, events, monkeypatch):
    writes, original_write = [], events._write
    monkeypatch.setattr(
        events, "_write", lambda df: writes.append(df) or original_write(df)
    )
    updates = [
        (1, JANUARY, 1, 3),
        (2, JANUARY, 1, 3),
        (3, FEBRUARY, 1, 2),
        (4, FEBRUARY, 1, 2),
        (10**6, FEBRUARY, 1, 1),
    ]
    assert events.upsert(delivery(spark, *updates)) == {201901, 201902}
    assert read_visible_rows(events) == [
        (201901, 1, 1),
        (201901, 2, 1),
        (201902, 3, 1),
        (201902, 4, 1),
        (201902, 10**6, 1),
    ]
    assert len(writes) == 1


@pytest.mark.parametrize(
    "delivered, wanted",
    [
        pytest.param([(1, 3), (5, 3)], [(1, 1), (2, 0), (5, 1)], id="an id is missing"),
        pytest.param(
            [(-32767, 3), (32770, 3)],
            [(-32767, 1), (1, 0), (2, 0), (32770, 1)],
            id="only low bits agree",
        ),
        pytest.param([(1, 3), (2, 1)], [(1, 1), (2, 0)], id="a row is older"),
        pytest.param(
            [(1, 3), (2, 3), (2, 3)], [(1, 1), (2, 1)], id="an id comes twice"
        ),
    ],
)
def test_upsert_merges_when_batch_cannot_replace_partition(
    spark, events, delivered, wanted
):
    events.upsert(
        delivery(
            spark,
            *((event_id, JANUARY, 1, load_day) for event_id, load_day in delivered),
        )
    )
    assert rows(events.stored([201901]), "event_id", "mess_low") == wanted


def test_monotonic_ids_and_timestamps_compress_well(spark, warehouse):
    table = warehouse.create_table(RAW_EVENTS)
    table.insert(
        delivery(
            spark,
            *(
                (97 * i, str(at(JANUARY) + timedelta(seconds=i)), 0, 1)
                for i in range(20_000)
            ),
        )
    )
    assert sum(file.stat().st_size for file in get_input_files(table.stored())) < 20_000


def test_last_write_wins_ties_regardless_of_file_mtime(spark, events):
    events.declare_view()
    for code in (1, 2):
        existing_files = get_input_files(events.stored())
        events.append(delivery(spark, (1, JANUARY, code, 2)))
        for file in get_input_files(events.stored()) - existing_files:
            os.utime(file, (1e9 - code, 1e9 - code))
    spark.catalog.refreshTable(events.name)
    rows_before = rows(spark.table(events.view_name))
    events.compact()
    assert read_visible_rows(events)[0] == (201901, 1, 2)
    assert rows_before == rows(spark.table(events.view_name)) == rows(events.read())


def test_append_distinct_marks_only_partitions_with_duplicate_keys_unmerged(
    spark, events
):
    new_rows = [(0, JANUARY, 1, 3), (9, JANUARY, 1, 3), (1, MARCH, 1, 3)]
    duplicate_row = (3, FEBRUARY, 1, 3)
    events.append_distinct(delivery(spark, *new_rows, duplicate_row))
    assert events.unmerged_months() == {201902}
    assert len(read_visible_rows(events)) == 7


def test_compaction_deduplicates_and_sorts_by_key(spark, events):
    events.append(
        delivery(spark, (0, JANUARY, 1, 3), (2, JANUARY, 1, 3), (2, JANUARY, 1, 3))
    )
    rows_before = read_visible_rows(events)
    old_files = get_input_files(events.stored([201901]))
    assert events.stored().count() == 7

    assert events.compact() == {201901}
    assert rows(events.stored(), "month_key", "event_id", "mess_low") == rows_before
    assert not any(file.exists() for file in old_files)
    (new_file,) = get_input_files(events.stored([201901]))
    assert pq.ParquetFile(new_file).read()["event_id"].to_pylist() == [0, 1, 2]
    assert "Exchange" not in executed_plan(events.read())
    assert events.compact() == set()


def test_compaction_failure_between_partitions_loses_no_data(
    spark, events, monkeypatch
):
    events.append(delivery(spark, (1, JANUARY, 1, 3), (3, FEBRUARY, 1, 3)))
    rows_before = read_visible_rows(events)
    original_sql = spark.sql

    def fail_on_february(statement):
        if "201902) SET LOCATION" in statement:
            raise ConnectionError
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", fail_on_february)
        events.compact()
    assert read_visible_rows(events) == rows_before
    events.compact()
    assert rows(events.stored(), "month_key", "event_id", "mess_low") == rows_before


def test_files_from_earlier_run_are_detached_but_not_deleted(spark, warehouse, events):
    files = get_input_files(events.stored())
    reopened_warehouse = Warehouse(spark, warehouse.database, warehouse.location)
    table = reopened_warehouse.table(RAW_EVENTS)
    table.drop_months([201901])
    table.upsert(delivery(spark, (3, FEBRUARY, 1, 3)))
    table.append(delivery(spark, (9, JANUARY, 1, 3)))

    assert read_visible_rows(table) == [(201901, 9, 1), (201902, 3, 1), (201902, 4, 0)]
    assert all(file.exists() for file in files)
    assert set(reopened_warehouse.folders.detached) == {
        f"file:{file.parent}" for file in files
    }


def test_unpartitioned_table_merges_versions_in_path_with_special_characters(
    spark, tmp_path
):
    table = Warehouse(
        spark, "awkward_location", str(tmp_path / "the desk's data")
    ).create_table(DIM_OUTCOMES)

    def make_outcomes(*records):
        return create_local_dataframe(
            spark,
            records,
            "result_code int, result_description string, loaded_at timestamp_ntz",
        )

    table.append(make_outcomes((1, "old", at(JANUARY)), (1, "old", at(JANUARY))))
    table.upsert(make_outcomes((1, "new", at(FEBRUARY)), (2, "old", at(JANUARY))))
    table.append(make_outcomes((1, "stale", at(JANUARY)), (2, None, at(MARCH))))
    assert rows(table.read(), "result_code", "result_description") == [
        (1, "new"),
        (2, None),
    ]
    table.compact()
    assert rows(table.stored(), "result_code", "result_description") == [
        (1, "new"),
        (2, None),
    ]
    assert set(tmp_path.rglob("*.parquet")) == get_input_files(table.stored())


def test_repeated_create_preserves_rows_and_unmerged_versions(spark, warehouse, events):
    events.append(delivery(spark, (1, JANUARY, 1, 3)))
    warehouse.create()
    column_metadata = rows(warehouse.describe())
    assert len(column_metadata) == 43
    assert ("raw_events", "month_key", 7, "int", None, True, 4) in column_metadata
    assert ("raw_events", "event_id", 1, "bigint", 1, False, 4) in column_metadata
    assert (
        "fact_alarm_events",
        "event_id",
        1,
        "bigint",
        2,
        False,
        0,
    ) in column_metadata


def test_read_period_prunes_partitions(events):
    period_df = reads.read_period(events, at(JANUARY), at("2019-02-01"))
    assert rows(period_df, "event_id") == [(1,), (2,)]
    assert get_input_files(period_df) == get_input_files(events.stored([201901]))
    assert reads.read_period(events, at("2019-01-01"), at(JANUARY)).isEmpty()


def test_fetch_by_id_returns_one_row_per_requested_id(spark, events):
    events.append(delivery(spark, (1, MARCH, 1, 3)))
    ids_df = create_local_dataframe(
        spark, [(1,), (1,), (3,), (99,), (None,)], "event_id bigint"
    )
    result_df = reads.fetch_by_id(events, ids_df)
    assert rows(result_df, "event_id", "is_found", "mess_low") == [
        (1, True, 1),
        (3, True, 0),
        (99, False, None),
    ]
    assert reads.fetch_by_id(events, ids_df.limit(0)).isEmpty()
