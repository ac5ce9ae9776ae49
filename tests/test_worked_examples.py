"""Test reports on small synthetic datasets against hand-computed results."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest

from tests.support import (
    ARM,
    BREAK_IN,
    DISARM,
    LINK_BACK,
    LINK_LOSS,
    MAINS_BACK,
    MAINS_LOSS,
    PING,
    alarm,
    at,
    card,
    make_dump_line,
    make_event,
    rows,
    write_source,
)
from watchdesk.quality import queries as quality
from watchdesk.reports import queries as reports

HOUR, DAY = 3600, 86400
OTHER, DESK = (1, 2), (0, 1)


def hashed_object_id(cell: int) -> str:
    return hashlib.sha256(f"1-{cell}".encode()).hexdigest()[:8]


def after_noon(offset: str):
    """Return the timestamp ``offset`` (``MM:SS``) after noon on a fixed date."""
    return at(f"2019-05-05 12:{offset}")


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: rows(query(spark, write_source(tmp_path, **tables)))


def test_outage_spans_first_loss_to_next_recovery(answer):
    signals = [
        make_event(1, after_noon("00:00"), code=LINK_BACK),
        make_event(2, after_noon("01:00.9"), code=LINK_LOSS),
        make_event(3, after_noon("02:00"), code=LINK_LOSS),
        make_event(4, after_noon("02:30"), code=MAINS_BACK),
        make_event(5, after_noon("03:00"), code=LINK_BACK),
        make_event(6, after_noon("03:00"), code=LINK_LOSS),
        make_event(7, after_noon("04:00"), OTHER, LINK_BACK),
        make_event(8, after_noon("05:00"), DESK, LINK_LOSS),
        make_event(9, after_noon("02:20"), code=MAINS_LOSS),
    ]
    assert answer(reports.outage_intervals, event_data=signals) == [
        (
            2,
            hashed_object_id(1),
            "link",
            after_noon("01:00"),
            after_noon("03:00"),
            120,
            2,
        ),
        (6, hashed_object_id(1), "link", after_noon("03:00"), None, None, 1),
        (
            9,
            hashed_object_id(1),
            "mains",
            after_noon("02:20"),
            after_noon("02:30"),
            10,
            1,
        ),
    ]


def test_guard_state_uses_latest_change_at_or_before_alarm_second(answer):
    state_changes = [
        make_event(1, after_noon("01:00"), code=ARM),
        make_event(2, after_noon("05:00.9"), code=ARM),
    ]
    state_changes += [make_event(3, after_noon("05:00.1"), code=DISARM)]
    alarms = [
        alarm(1, after_noon("00:59")),
        alarm(2, after_noon("04:59")),
        alarm(3, after_noon("05:00")),
        alarm(4, after_noon("09:00"), OTHER),
    ]
    alarms += [alarm(5, after_noon("09:00"), DESK)]
    assert answer(
        reports.guard_state_at_alarm, event_data=state_changes, alarm=alarms
    ) == [
        (1, hashed_object_id(1), "unknown", None, None),
        (2, hashed_object_id(1), "armed", 1, 239),
        (3, hashed_object_id(1), "disarmed", 3, 0),
        (4, hashed_object_id(2), "unknown", None, None),
    ]


def test_peaks_include_carried_over_alarms_and_exclude_just_closed_alarms(answer):
    alarms = [
        alarm(1, "2019-01-01 23:00", seconds=3 * DAY),
        alarm(2, "2019-01-03 10:00"),
        alarm(3, "2019-01-03 10:01"),
        alarm(4, "2019-01-03 11:00", seconds=0),
        alarm(5, "2019-01-04 22:00"),
        *(alarm(alarm_id, "2019-01-04 23:00") for alarm_id in (6, 7, 8)),
    ]
    assert answer(reports.open_alarm_peaks, alarm=alarms) == [
        (date(2019, 1, 1), 1, 1, at("2019-01-01 23:00")),
        (date(2019, 1, 3), 2, 2, at("2019-01-03 10:00")),
        (date(2019, 1, 4), 4, 3, at("2019-01-04 23:00")),
    ]


def test_links_and_time_window_matches_are_counted_separately(answer):
    offsets = {1: "04:59", 2: "05:00", 3: "15:00.9", 4: "15:01"}
    signals = [
        make_event(event_id, after_noon(offset)) for event_id, offset in offsets.items()
    ]
    signals += [
        make_event(5, after_noon("10:00"), OTHER),
        make_event(6, after_noon("10:00"), DESK),
    ]
    links = [(1, 1), (2, 1), (2, 1), (5, 1), (6, 1), (99, 1), (None, 1)]
    alarms = [alarm(1, after_noon("10:00")), alarm(2, after_noon("59:00"))]
    actual = answer(
        quality.dq_links_against_time,
        event_data=signals,
        alarm=alarms,
        alarm_event=links,
    )
    assert actual == [(1, 3, 2, 1), (2, 0, 0, 0)]


def test_rollup_counts_distinct_objects_at_every_grain(answer):
    signals = [
        make_event(1, "2018-12-31", code=BREAK_IN),
        make_event(2, "2019-01-01", code=BREAK_IN),
        make_event(3, "2019-01-02", OTHER, BREAK_IN),
        make_event(4, "2019-01-03", DESK, PING),
        make_event(5, "2016-01-01"),
    ]
    assert answer(reports.event_volume_rollup, event_data=signals) == [
        ("category", 2018, 201812, "Шлейфы", 1, 1, 1),
        ("category", 2019, 201901, None, 1, 0, 0),
        ("category", 2019, 201901, "Шлейфы", 2, 2, 2),
        ("month", 2018, 201812, None, 1, 1, 1),
        ("month", 2019, 201901, None, 3, 2, 2),
        ("total", None, None, None, 4, 3, 2),
        ("year", 2018, None, None, 1, 1, 1),
        ("year", 2019, None, None, 3, 2, 2),
    ]


def test_service_time_is_split_by_month_and_clipped_to_archive_end(answer):
    signals = [
        make_event(1, "2019-09-30 22:00", code=ARM),
        make_event(2, "2019-09-30 23:00", code=ARM),
        make_event(3, "2019-11-01 01:00", code=DISARM),
        make_event(4, "2019-12-31 21:00", code=MAINS_LOSS),
        make_event(5, "2020-01-05", code=MAINS_BACK),
    ]
    assert answer(reports.monthly_service_time, event_data=signals) == [
        (hashed_object_id(1), 201909, 2 * HOUR, 0, 0),
        (hashed_object_id(1), 201910, 31 * DAY, 0, 0),
        (hashed_object_id(1), 201911, HOUR, 0, 0),
        (hashed_object_id(1), 201912, 0, 0, 3 * HOUR),
    ]


def test_duplicate_signals_require_same_object_second_and_type(answer):
    duplicates = [
        make_event(event_id, after_noon(f"00:00.{event_id}")) for event_id in (7, 3, 5)
    ]
    distinct_signals = [
        make_event(1, after_noon("00:01")),
        make_event(2, after_noon("00:00"), OTHER),
        make_event(4, after_noon("00:00"), code=ARM),
    ]
    desk_signals = [
        make_event(event_id, after_noon("00:00"), DESK) for event_id in (8, 9)
    ]
    actual = answer(
        quality.dq_repeated_signals,
        event_data=duplicates + distinct_signals + desk_signals,
    )
    assert actual == [(hashed_object_id(1), after_noon("00:00"), PING, 3, 3)]


def test_malformed_line_with_readable_key_is_not_reported_as_removed_card(answer):
    cells_by_dump = {
        "2020-02-01": (1, 2, 3, 4, 5),
        "2020-03-01": (1, 6),
        "2020-04-01": (1, 2, 3, 4, 6),
    }
    lines = [
        make_dump_line(0, dumped_at, card(1, cell))
        for dumped_at, cells in cells_by_dump.items()
        for cell in cells
    ]
    # Deliberately truncated or undecodable lines. The last one could be a prefix of a longer key.
    malformed_lines = [b"1|2|\xd0", b"1|3|\xff" + b"|" * 9, b"1|4", b"1|9"]
    lines += [(0, at("2020-03-01"), None, line) for line in malformed_lines]
    actual = answer(
        quality.dump_card_turnover,
        defobj_dump=[
            (line_number, *line[1:]) for line_number, line in enumerate(lines)
        ],
    )
    assert actual == sorted(
        [
            (hashed_object_id(5), at("2020-03-01"), "vanished"),
            (hashed_object_id(6), at("2020-03-01"), "appeared"),
        ]
    )


def test_unhandled_signals_count_alarms_open_at_event_time(answer):
    offsets = {1: "00:00", 2: "00:59", 3: "01:00", 4: "30:00", 5: "00:10"}
    signals = [
        make_event(event_id, after_noon(offset), code=BREAK_IN)
        for event_id, offset in offsets.items()
    ]
    signals += [
        make_event(6, after_noon("00:10"), DESK, BREAK_IN),
        make_event(7, after_noon("00:10")),
    ]
    alarms = [
        alarm(1, after_noon("00:00")),
        alarm(2, after_noon("00:30")),
        alarm(3, after_noon("29:30"), OTHER),
    ]
    actual = answer(
        quality.unhandled_alarm_signals,
        event_data=signals,
        alarm=alarms,
        alarm_event=[(5, 3), (4, 99)],
    )
    assert [(row[0], row[-1]) for row in actual] == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 0),
        (6, None),
    ]
