"""Tests that jobs delete exactly those scratch tables their results do not depend on."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import get_input_files, rows
from watchdesk.operators.components import connected_components
from watchdesk.runtime import ScratchSpace


def test_previous_scratch_table_is_deleted_only_after_next_write_succeeds(spark):
    with ScratchSpace(spark) as scratch:
        first_df = scratch.keep_only(spark.range(3), "first")
        first_file = get_input_files(first_df).pop()
        with pytest.raises(PySparkException):
            scratch.keep_only(first_df.select("id", "id"), "unwritable")
        assert first_file.exists()

        second_df = scratch.keep_only(first_df.filter("id > 0"), "second")
        second_file = get_input_files(second_df).pop()
        assert rows(second_df) == [(1,), (2,)] and not first_file.exists()
    assert not second_file.exists()


@pytest.mark.parametrize("length", [0, 5])
def test_connected_components_cleans_up_intermediate_edge_tables(
    spark, monkeypatch, tmp_path, length
):
    monkeypatch.setattr(
        "watchdesk.runtime.scratch_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    edges_df = spark.range(length).select(
        col("id").alias("src"), (col("id") + 1).alias("dst")
    )
    assert len({root for _, root in rows(connected_components(edges_df))}) == bool(
        length
    )
    assert [folder.name for folder in tmp_path.iterdir()] == (
        ["pieces"] if length else []
    )
