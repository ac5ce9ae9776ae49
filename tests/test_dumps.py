"""Tests that byte-level validation of dump lines agrees with decoding them. The lines are deliberately corrupted."""

from __future__ import annotations

from random import Random

from tests.support import card, make_dump_line, executed_plan, rows
from watchdesk.runtime import materialize, create_local_dataframe
from watchdesk.sources import dumps
from watchdesk.sources.schemas import SCHEMAS


def reference_decode_status(raw: bytes | None, charset: str | None) -> str:
    if not raw:
        return "empty"
    try:
        return (
            "ok"
            if raw.decode("cp1251" if charset == "WIN1251" else "utf-8").count("|")
            == 11
            else "bad_fields"
        )
    except UnicodeDecodeError:
        return "bad_encoding"


def test_detects_malformed_lines_without_decoding(spark):
    rng, lines = Random(0), []
    for line_id in range(600):
        *metadata, raw = make_dump_line(
            line_id,
            "2020-02-01",
            card(1, line_id),
            rng.choice(["WIN1251", "UTF8", None]),
        )
        offset = rng.randrange(len(raw))
        injected_bytes = rng.choice(
            [b"", b"|", b"\x98", b"\xd0", b"\xf0", b"\xed\xa0\x80"]
        )
        lines.append(
            (
                *metadata,
                rng.choice(
                    [
                        None,
                        raw[:offset],
                        *[raw[:offset] + injected_bytes + raw[offset:]] * 4,
                    ]
                ),
            )
        )
    dump_df = materialize(
        create_local_dataframe(spark, lines, SCHEMAS["defobj_dump"]), "dump"
    )

    malformed_df = dumps.get_malformed_lines(dump_df)
    statuses = rows(malformed_df, "line_id", "line_status") + [
        (line_id, "ok")
        for (line_id,) in rows(dumps.parse_well_formed_lines(dump_df), "line_id")
    ]
    assert sorted(statuses) == [
        (line_id, reference_decode_status(raw, charset))
        for line_id, _, charset, raw in lines
    ]
    assert "Generate" not in executed_plan(malformed_df)
