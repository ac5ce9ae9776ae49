"""Tests that completed outputs are reused, while incomplete outputs and those from different inputs are not."""

from __future__ import annotations

import pytest

from tests.support import rows
from watchdesk.llm.resuming import fingerprint_files, load_or_compute


@pytest.mark.parametrize("size", [0, 3])
def test_reuses_only_completed_attempts(spark, tmp_path, size):
    writer_without_marker = spark.range(99).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/stage/a-stopped-attempt")
    for compute in (lambda: spark.range(size), lambda: pytest.fail("computed again")):
        assert rows(load_or_compute(spark, f"{tmp_path}/stage", compute)) == rows(
            spark.range(size)
        )
    assert (tmp_path / "stage/a-stopped-attempt").exists()


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "lang=en").mkdir()
    digests = [fingerprint_files(spark, [str(tmp_path)])]
    for name, content in [("one", "a"), ("two", "a"), ("one", "longer")]:
        (tmp_path / "lang=en" / name).write_text(content)
        digests.append(fingerprint_files(spark, [str(tmp_path)]))
    assert (
        len(set(digests)) == 4
        and fingerprint_files(spark, [str(tmp_path)]) == digests[-1]
    )
