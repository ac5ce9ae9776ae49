"""Tests that erasure removes a client from the streaming tables and that the streams resume afterwards."""

from __future__ import annotations

import pytest

from tests.support import (
    LINK_LOSS,
    append_source_file,
    alarm,
    card,
    make_event,
    rows,
    write_source,
)
from watchdesk.jobs import erasure, load
from watchdesk.plans.star import SourceStarSchema
from watchdesk.sources.files import ParquetSource
from watchdesk.streaming.alerts import EventBursts, GroupOutages
from watchdesk.streaming.boards import ObjectStates
from watchdesk.streaming.links import AlarmMatches


def make_event_burst(first_id: int, count: int, key: tuple) -> list[tuple]:
    return [
        make_event(first_id + i, f"2017-01-10 12:00:{i:02}", key, LINK_LOSS)
        for i in range(count)
    ]


@pytest.fixture
def source_dir(tmp_path) -> str:
    """Write a source with a 12-event burst for client 7 and a 10-event burst for the other client."""
    return write_source(
        tmp_path,
        defobj=[card(1, 1), card(7, 1, kodorg=7)],
        event_data=make_event_burst(1, 10, (1, 1)) + make_event_burst(70, 12, (7, 1)),
        alarm=[alarm(1, "2017-01-10"), alarm(70, "2017-01-10", (7, 1))],
        alarm_event=[(1, 1), (70, 1), (2, 70), (71, 70)],
    )


def test_erasure_removes_only_target_client_and_stream_resumes(
    spark, warehouse, source_dir
):
    source = ParquetSource(spark, source_dir)
    load.load_star_schema(SourceStarSchema(source), warehouse)
    jobs = [
        job_class(source, warehouse)
        for job_class in (ObjectStates, EventBursts, GroupOutages, AlarmMatches)
    ]
    for job in jobs:
        job.catch_up()
    states, bursts, outages, matches = jobs
    assert (
        rows(states.read(), "events") == rows(bursts.read(), "events") == [(10,), (12,)]
    )

    erasure.erase_client(warehouse, 7)

    for remaining_df in (states.read(), bursts.read(), bursts.table.stored()):
        assert rows(remaining_df, "events") == [(10,)]
    assert rows(outages.table.stored(), "grp", "losses") == [(1, 10), (1, 10)]
    assert rows(matches.read(), "alarm_id", "event_id") == [(1, 1)]

    append_source_file(source_dir, "event_data", [make_event(99, "2017-01-11")])
    assert rows(states.catch_up(), "events") == [(11,)]
