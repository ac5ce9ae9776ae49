"""Tests for batch job guarantees: quarantine, idempotency, and failure recovery."""

from __future__ import annotations

import hashlib
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    alarm,
    at,
    card,
    make_dump_line,
    make_event,
    get_input_files,
    rows,
    write_source,
)
from watchdesk.jobs import erasure, incremental, load, maintenance, publish, reload
from watchdesk.plans.facts import ARCHIVE_END, FIRST_YEAR
from watchdesk.plans.star import SourceStarSchema
from watchdesk.runtime import create_local_dataframe
from watchdesk.sources.files import ParquetSource
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import (
    DIM_OBJECTS,
    FACT_ALARM_EVENTS,
    RAW_ALARMS,
    RAW_EVENTS,
    STAR_TABLES,
)
from watchdesk.warehouse.table import Table

NEXT_DAY = at("2020-01-02")

TABLES = {
    "defobj": [card(1, 1), card(1, 2, kodorg=None)],
    "event_data": [
        make_event(1, "2016-12-31 23:59:59.999"),
        make_event(2, "2017-01-01"),
        make_event(3, "2017-02-01", (1, 2)),
        make_event(4, "2017-03-01", (9, 9)),
        make_event(5, "2017-03-01", code=256),
        make_event(6, None, code=256),
    ],
    "alarm": [
        alarm(9, "2016-01-01"),
        alarm(10, "2017-01-01"),
        alarm(11, "2017-01-01", seconds=None),
    ],
    "alarm_event": [
        (1, 9),
        (None, 9),
        (2, 10),
        (2, 10),
        (None, 10),
        (77, 13),
        (2, None),
    ],
    "event_feed": [
        (*make_event(3, "2017-02-02", code=1), NEXT_DAY),
        (*make_event(7, "2020-01-01"), NEXT_DAY),
        (*make_event(8, "2020-01-01"), NEXT_DAY),
        (*make_event(9, "2020-01-01", code=None), NEXT_DAY),
    ],
}


@pytest.fixture
def source(spark, tmp_path):
    return ParquetSource(spark, write_source(tmp_path / "source", **TABLES))


@pytest.fixture
def archived_events(source, warehouse):
    load.load_table(SourceStarSchema(source), warehouse, RAW_EVENTS)
    return warehouse.table(RAW_EVENTS)


def inject_write_failure(monkeypatch, method_name, spec, after_storing="false"):
    """Patch a table's write method to store only the rows matching ``after_storing``, then raise."""
    original_write = getattr(Table, method_name)

    def failing_write(table, df):
        if table.spec != spec:
            return original_write(table, df)
        original_write(table, df.filter(after_storing))
        raise ConnectionError

    monkeypatch.setattr(Table, method_name, failing_write)


def test_load_fails_fast_on_missing_settings(spark, source, warehouse):
    with pytest.raises(ValueError, match="first_year, loaded_at"):
        load.load_warehouse(source, warehouse, None, None)
    assert not spark.catalog.databaseExists(warehouse.database)


def test_load_fails_fast_on_missing_source_column(spark, source, warehouse):
    (extract_file,) = get_input_files(source.table("event_data"))
    pq.write_table(pq.read_table(extract_file).drop_columns("dttm"), extract_file)
    with pytest.raises(ValueError, match="event_data.dttm"):
        load.load_warehouse(source, warehouse, FIRST_YEAR, ARCHIVE_END)
    assert not spark.catalog.databaseExists(warehouse.database)


def test_failed_load_recovers_on_rerun(source, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_write_failure(patch, "upsert", RAW_ALARMS)
        load.load_warehouse(source, warehouse, FIRST_YEAR, ARCHIVE_END)
    assert [warehouse.table(spec).read().count() for spec in STAR_TABLES] == [
        1,
        8,
        4,
        3,
        0,
        0,
    ]
    assert rows(warehouse.quarantine.read("defobj"), "mdm", "broken_rule") == [
        (2, "kodorg is missing")
    ]
    assert rows(warehouse.quarantine.read("event_data"), "eventid", "broken_rule") == [
        (5, "messlow is not a whole number in 0..255")
    ]

    assert rows(load.load_warehouse(source, warehouse, FIRST_YEAR, NEXT_DAY)) == [
        ("dim_event_types", 8, 8, 0, None),
        ("dim_objects", 2, 1, 1, None),
        ("dim_outcomes", 4, 4, 0, None),
        ("fact_alarm_events", 7, 2, 1, None),
        ("raw_alarms", 3, 1, 1, 1),
        ("raw_events", 6, 3, 1, 3),
    ]
    for spec in STAR_TABLES:
        assert rows(warehouse.table(spec).stored()) == rows(
            SourceStarSchema(source, FIRST_YEAR, NEXT_DAY).table(spec)
        )

    versions = rows(
        maintenance.build_version_report(warehouse),
        "repeated_keys",
        "oldest_load",
        "newest_load",
    )
    assert versions == [(0, NEXT_DAY, NEXT_DAY)] * 6
    assert rows(publish.publish_dashboards(warehouse)) == rows(
        publish.publish_dashboards(warehouse)
    )


def test_no_links_are_loaded_without_alarms(spark, tmp_path):
    source = ParquetSource(spark, write_source(tmp_path, alarm_event=[(1, 1)]))
    assert SourceStarSchema(source).table(FACT_ALARM_EVENTS).isEmpty()


def test_partial_event_load_resumes_from_previous_watermark(
    source, warehouse, archived_events, monkeypatch
):
    archive_files = get_input_files(archived_events.stored())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_write_failure(patch, "insert", RAW_EVENTS, after_storing="event_id = 8")
        incremental.load_new_events(source, warehouse, FIRST_YEAR, NEXT_DAY)

    assert rows(
        incremental.load_new_events(source, warehouse, FIRST_YEAR, NEXT_DAY), "event_id"
    ) == [(7,), (8,)]
    assert incremental.load_new_events(
        source, warehouse, FIRST_YEAR, NEXT_DAY
    ).isEmpty()
    assert rows(archived_events.read(), "event_id", "mess_low") == [
        (2, 0),
        (3, 0),
        (4, 0),
        (7, 0),
        (8, 0),
    ]
    assert archive_files < get_input_files(archived_events.stored())

    archived_events.drop_months([202001])
    assert rows(
        incremental.load_new_events(source, warehouse, FIRST_YEAR, NEXT_DAY), "event_id"
    ) == [(7,), (8,)]


def test_incremental_load_into_empty_table_ingests_entire_feed(source, warehouse):
    assert rows(
        incremental.load_new_events(source, warehouse, FIRST_YEAR, NEXT_DAY), "event_id"
    ) == [(3,), (7,), (8,)]


@pytest.mark.parametrize(
    "stopped_table", [RAW_ALARMS, FACT_ALARM_EVENTS], ids=lambda spec: spec.name
)
def test_failed_alarm_load_recovers_without_data_loss_or_duplicates(
    source, warehouse, monkeypatch, stopped_table
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_write_failure(patch, "insert", stopped_table)
        incremental.load_new_alarms(source, warehouse, FIRST_YEAR, ARCHIVE_END)
    new_alarms_df = incremental.load_new_alarms(
        source, warehouse, FIRST_YEAR, ARCHIVE_END
    )
    assert rows(new_alarms_df, "alarm_id", "links") == [(10, 1)]

    assert incremental.load_new_alarms(
        source, warehouse, FIRST_YEAR, NEXT_DAY
    ).isEmpty()
    links = rows(warehouse.table(FACT_ALARM_EVENTS).read())
    assert links == [(1, 9, ARCHIVE_END), (2, 10, ARCHIVE_END), (77, 13, ARCHIVE_END)]
    assert rows(warehouse.table(RAW_ALARMS).read(), "alarm_id", "loaded_at") == [
        (10, ARCHIVE_END)
    ]


def test_dump_upsert_replaces_whole_cards_and_is_idempotent(spark, tmp_path, warehouse):
    # The names are fictitious, and the last line is intentionally truncated.
    lines = [
        make_dump_line(
            1,
            "2020-01-01",
            card("01", 1, kodorg=11, naimobj="Петров А.Б.", blkhardware="07"),
            "WIN1251",
        ),
        make_dump_line(2, "2020-03-01", card(1, 2, kodorg=21)),
        make_dump_line(
            3,
            "2020-03-01",
            card(1, 2, kodorg="+22", kateg="1.0", adrobj=None, datazakl="03.02.2001"),
        ),
        make_dump_line(4, "2020-02-01", card(1, 2, kodorg=23)),
        make_dump_line(5, "2020-04-01", card(1, 2, kodorg="24.5")),
        make_dump_line(6, "2019-01-01", card(1, 3, kodorg=31)),
        make_dump_line(7, "2020-02-01", card(1, "01", kodorg=41, blkhardware="нет")),
        make_dump_line(8, "2020-02-01", (1, 4)),
    ]
    source = ParquetSource(
        spark,
        write_source(
            tmp_path, defobj=[card(1, i) for i in (1, 2, 3)], defobj_dump=lines
        ),
    )
    load.load_table(SourceStarSchema(source), warehouse, DIM_OBJECTS)
    columns = (
        "client_id",
        "object_name",
        "address",
        "hardware_code",
        "hardware_name",
        "contract_date",
        "loaded_at",
    )

    for _ in range(2):
        reload.upsert_card_dumps(source, warehouse)
        assert rows(warehouse.table(DIM_OBJECTS).read(), *columns) == [
            (1, "Склад Зюйд", "г. Энск, ул. Мира", 7, "панель", None, ARCHIVE_END),
            (11, "Физическое лицо", "г. Энск, ул. Мира", 7, None, None, ARCHIVE_END),
            (22, "Частное лицо", None, 7, "панель", date(2001, 2, 3), at("2020-03-01")),
            (
                41,
                "Склад Зюйд",
                "г. Энск, ул. Мира",
                None,
                "без прибора",
                None,
                at("2020-02-01"),
            ),
        ]
    assert rows(
        warehouse.quarantine.read("defobj_dump"),
        "line_id",
        "raw_line",
        "line_status",
        "broken_rule",
    ) == [
        (5, None, None, f"client_id is not a whole number in 0..{2**63 - 1}"),
        (8, b"1|4", "bad_fields", None),
    ]


def test_resolve_orphans_rewrites_only_changed_partitions(
    spark, warehouse, archived_events
):
    unaffected_files = get_input_files(archived_events.stored([201701, 201702]))
    object_ids_df = create_local_dataframe(
        spark, rows(archived_events.read(), "object_id_anon"), "object_id_anon string"
    )

    assert rows(maintenance.resolve_orphans(warehouse, object_ids_df))[-1] == (
        201703,
        1,
        1,
        0,
        1,
    )
    files_after_repair = get_input_files(archived_events.stored())
    assert unaffected_files < files_after_repair
    assert rows(maintenance.resolve_orphans(warehouse, object_ids_df))[-1] == (
        201703,
        1,
        0,
        0,
        0,
    )
    assert get_input_files(archived_events.stored()) == files_after_repair


@pytest.mark.usefixtures("archived_events")
def test_summary_refresh_drops_superseded_versions_and_preserves_other_partitions(
    source, warehouse
):
    maintenance.refresh_daily_summary(warehouse)
    summary = warehouse.table(maintenance.DAILY_SUMMARY)
    unaffected_files = get_input_files(summary.stored([201701, 201703]))
    changed_months = reload.upsert_event_feed(source, warehouse, FIRST_YEAR)

    for _ in range(2):
        assert rows(maintenance.refresh_daily_summary(warehouse, changed_months)) == [
            (date(2017, 1, 1), 0, 1, 0, 1),
            (date(2017, 2, 2), 1, 1, 0, 1),
            (date(2017, 3, 1), 0, 1, 1, 1),
            (date(2020, 1, 1), 0, 2, 0, 1),
        ]
    assert unaffected_files < get_input_files(summary.stored())


def test_retention_drops_expired_partitions_without_rewriting_files(
    warehouse, archived_events
):
    warehouse.create_table(RAW_ALARMS)
    expired_files = get_input_files(archived_events.stored([201701]))
    retained_files = get_input_files(archived_events.stored([201702, 201703]))
    with pytest.raises(ValueError, match="YYYYMM"):
        maintenance.drop_months_before(warehouse, 20170201)

    assert rows(maintenance.drop_months_before(warehouse, 201702), "rows_after") == [
        (0,),
        (1,),
        (1,),
    ]
    assert rows(
        maintenance.drop_months_before(warehouse, 201702), "rows_before", "rows_after"
    ) == [(1, 1), (1, 1)]
    assert get_input_files(archived_events.stored()) == retained_files
    assert not any(file.exists() for file in expired_files)


@pytest.mark.usefixtures("archived_events")
def test_summary_refresh_matches_full_rebuild_after_retention(warehouse):
    warehouse.create_table(RAW_ALARMS)
    maintenance.refresh_daily_summary(warehouse)
    maintenance.drop_months_before(warehouse, 201703)
    assert rows(maintenance.refresh_daily_summary(warehouse)) == [
        (date(2017, 3, 1), 0, 1, 1, 1)
    ]


def test_status_history_retains_dumps_removed_from_source(spark, tmp_path, warehouse):
    for dumped_at, guard_code in (
        ("2020-02-01", 1),
        ("2020-03-01", 0),
        ("2020-03-01", 0),
    ):
        lines = [make_dump_line(1, dumped_at, card(1, 1, guard=guard_code))]
        source = ParquetSource(
            spark, write_source(tmp_path / dumped_at, defobj_dump=lines)
        )
        history_df = reload.write_status_history(source, warehouse)
        history = rows(history_df, "version_no", "valid_from", "valid_to", "guard_code")
    assert history == [
        (1, at("2020-02-01"), at("2020-03-01"), 1),
        (2, at("2020-03-01"), None, 0),
    ]


def test_quarantine_is_idempotent_and_preserves_source_duplicates(spark, warehouse):
    for rejected_rows in (
        [(None, 1), (None, 1), (None, 2)],
        [(None, 1), (None, 1), (None, 3)],
    ):
        warehouse.quarantine.add(
            "alarm_event",
            create_local_dataframe(
                spark, rejected_rows, "eventid bigint, alarmid bigint"
            ),
        )
    assert rows(warehouse.quarantine.read("alarm_event")) == [
        (None, 1),
        (None, 1),
        (None, 2),
        (None, 3),
    ]


def test_sync_recovers_from_failure_and_is_idempotent(source, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_write_failure(patch, "append_distinct", FACT_ALARM_EVENTS)
        incremental.sync(source, warehouse, FIRST_YEAR, ARCHIVE_END)
    event_files = get_input_files(warehouse.table(RAW_EVENTS).stored())

    for _ in range(2):
        report_df = incremental.sync(source, warehouse, FIRST_YEAR, ARCHIVE_END)
        for spec in STAR_TABLES:
            assert rows(warehouse.table(spec).read()) == rows(
                SourceStarSchema(source).table(spec)
            )
    assert rows(report_df)[3:6] == [
        ("fact_alarm_events", None, 10, 2, 2, 2),
        ("raw_alarms", 201701, 10, 1, 1, 1),
        ("raw_events", 201701, 4, 1, 1, 1),
    ]
    assert get_input_files(warehouse.table(RAW_EVENTS).stored()) == event_files
    assert rows(warehouse.quarantine.read("event_data"), "eventid") == [(5,)]


def test_purge_keeps_latest_version_and_rewrites_only_partitions_with_stale_rows(
    spark, archived_events
):
    def append_event_version(event_id, event_time, loaded_at):
        schema = "event_id bigint, object_id_anon string, dttm timestamp_ntz, mess_low int, loaded_at timestamp_ntz"
        archived_events.append(
            create_local_dataframe(
                spark, [(event_id, "a", at(event_time), 0, loaded_at)], schema
            )
        )

    append_event_version(4, "2017-01-05", ARCHIVE_END)
    append_event_version(3, "2017-04-01", NEXT_DAY)
    append_event_version(3, "2017-02-09", at("2020-01-03"))
    unaffected_files = get_input_files(archived_events.stored([201701, 201702]))

    assert maintenance.purge_moved_rows(archived_events) == {201703, 201704}
    assert maintenance.purge_moved_rows(archived_events) == set()
    expected = [(2, at("2017-01-01")), (3, at("2017-02-09")), (4, at("2017-01-05"))]
    assert rows(archived_events.read(), "event_id", "dttm") == expected
    assert get_input_files(archived_events.stored()) == unaffected_files


@pytest.fixture
def two_clients(spark, tmp_path, warehouse):
    """Load two clients. Client 7 owns one valid card, one rejected card, and all event and alarm IDs >= 70."""
    tables = {
        "defobj": [
            card(1, 1),
            card(7, 1, kodorg=7),
            card(7, 2, kodorg=7, created=None),
        ],
        "event_data": [
            make_event(1, "2017-01-01"),
            make_event(2, "2017-02-01"),
            make_event(70, "2017-02-01", (7, 1)),
            make_event(71, "2017-03-01", (7, 2)),
            make_event(72, "2017-03-01", (7, 1), code=None),
        ],
        "alarm": [
            alarm(1, "2017-01-01"),
            alarm(70, "2017-01-01", (7, 1)),
            alarm(71, "2017-01-01", (7, 2), None),
        ],
        "alarm_event": [(1, 1), (72, 1), (2, 71), (None, 70), (None, 1), (None, 1)],
    }
    load.load_star_schema(
        SourceStarSchema(ParquetSource(spark, write_source(tmp_path, **tables))),
        warehouse,
    )


@pytest.mark.usefixtures("two_clients")
def test_erasure_recovers_from_failure_and_removes_client_from_all_files(
    warehouse, monkeypatch
):
    january_files = get_input_files(warehouse.table(RAW_EVENTS).stored([201701]))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_write_failure(patch, "replace", RAW_EVENTS, after_storing="true")
        erasure.erase_client(warehouse, 7)
    erasure.erase_client(warehouse, 7)

    unchanged_df = erasure.erase_client(warehouse, 7).filter("rows_before = rows_after")
    report_df = unchanged_df.filter(
        "table_name NOT IN ('dim_event_types', 'dim_outcomes')"
    )
    assert rows(report_df, "table_name", "store", "month_key", "rows_after") == [
        ("dim_objects", "table", None, 1),
        ("fact_alarm_events", "quarantine", None, 2),
        ("fact_alarm_events", "table", None, 1),
        ("raw_alarms", "table", 201701, 1),
        ("raw_events", "table", 201701, 1),
        ("raw_events", "table", 201702, 1),
    ]
    assert (
        get_input_files(warehouse.table(RAW_EVENTS).stored([201701])) == january_files
    )
    for file in Path(warehouse.location.removeprefix("file:")).rglob("*.parquet"):
        for row in pq.ParquetFile(file).read().to_pylist():
            assert 7 not in (row.get("client_id"), row.get("kodorg")) and not {
                70,
                71,
                72,
            } & set(row.values())


@pytest.mark.usefixtures("two_clients")
def test_erasure_in_later_run_reports_detached_folders_with_client_data(
    spark, warehouse
):
    reopened_warehouse = Warehouse(spark, warehouse.database, warehouse.location)
    erasure.erase_client(reopened_warehouse, 7)
    assert reopened_warehouse.quarantine.read("defobj").isEmpty()
    assert (
        f"{reopened_warehouse.quarantine.folder('defobj')}/load-1.0"
        in reopened_warehouse.folders.detached
    )
    assert len(reopened_warehouse.folders.detached) == 9


@pytest.mark.usefixtures("two_clients")
def test_erasure_removes_client_from_dumps_and_preserves_other_clients(
    spark, warehouse, tmp_path_factory
):
    # The name is fictitious, and lines 6 onward are intentionally malformed.
    name = "Выдумкин"
    client_line, other_line = (
        make_dump_line(0, "2020-03-01", fields)[-1]
        for fields in (card(7, 1, kodorg=7, naimobj=name), card(1, 7))
    )
    malformed_lines = [
        client_line[:21],
        client_line + b"\xff",
        other_line + client_line,
        other_line[:10] + client_line,
        other_line[:10],
        other_line + other_line,
    ]
    lines = [
        make_dump_line(1, "2020-02-01", card(7, 1, kodorg=2)),
        make_dump_line(2, "2020-03-01", card(7, 1, kodorg=7, naimobj=name)),
        make_dump_line(
            3, "2020-03-01", card(7, 3, kodorg="+7.0", naimobj=name), "WIN1251"
        ),
        make_dump_line(
            4, "2020-03-01", card(7, 4, kodorg=7, naimobj=name, created=None)
        ),
        make_dump_line(5, "2020-03-01", card(1, 7, created=None)),
        *(
            (line_id, at("2020-03-01"), None, raw_line)
            for line_id, raw_line in enumerate(malformed_lines, 6)
        ),
    ]
    source = ParquetSource(
        spark, write_source(tmp_path_factory.mktemp("dumps"), defobj_dump=lines)
    )
    reload.upsert_card_dumps(source, warehouse)
    reload.write_status_history(source, warehouse)
    erasure.erase_client(warehouse, 7)

    assert rows(warehouse.staging.read("defobj_dump"), "line_id") == [(1,), (5,)]
    assert rows(warehouse.quarantine.read("defobj_dump"), "line_id") == [
        (5,),
        (10,),
        (11,),
    ]
    assert [
        rows(table.read(), "client_id")
        for table in reload.list_history_tables(warehouse)
    ] == [[(2,)], [(2,)]]
    for file in Path(warehouse.location.removeprefix("file:")).rglob("*.parquet"):
        for row in pq.ParquetFile(file).read().to_pylist():
            assert row.get("client_id") != 7 and name not in row.values()
            assert name.encode() not in row.get("raw_line", b"")
