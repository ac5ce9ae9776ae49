"""Tests for the command-line interface across the warehouse lifecycle."""

from __future__ import annotations

import pytest

from tests.support import at
from watchdesk.cli import main, parse_parameters
from watchdesk.reports import events, objects


@pytest.mark.parametrize(
    "arguments",
    [
        "load --database desk --location somewhere",
        "load --source here --database desk",
        "copy --source-db absent.json --target-db absent.json",
        "report no_such_report --database desk --location somewhere",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_report_parameter_types_are_inferred_from_defaults():
    assert parse_parameters(objects.silent, ["as_of=2019-06-01", "quiet_days=7"]) == {
        "as_of": at("2019-06-01"),
        "quiet_days": 7,
    }
    assert parse_parameters(events.enriched, ["include_orphans=false"]) == {
        "include_orphans": False
    }
    with pytest.raises(ValueError, match="quiet_days"):
        parse_parameters(objects.silent, ["days=7"])


def test_strict_masking_persists_when_flag_is_omitted(spark, awkward_dir, tmp_path):
    common_args = [
        "--source",
        awkward_dir,
        "--database",
        "strict_desk",
        "--location",
        str(tmp_path),
    ]
    main(["load", *common_args, "--loaded-at", "2020-01-01", "--strict-masks"], spark)
    main(["upsert-cards", *common_args], spark)
    upserted_df = spark.table("strict_desk.dim_objects").filter(
        "loaded_at >= '2020-02-01'"
    )
    assert (
        upserted_df.count() > 0 == upserted_df.filter("address RLIKE '[0-9]'").count()
    )


def test_query_runs_directly_on_source_extracts(spark, awkward_dir, capsys):
    main(["query", "dq_orphan_events", "--source", awkward_dir], spark)
    assert "orphan_share" in capsys.readouterr().out
