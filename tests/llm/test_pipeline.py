"""Tests for the corpus pipeline: stage chaining, empty input, scratch cleanup and checkpoint recovery."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_RECORDS, junk, prose, make_record
from tests.support import get_input_files, rows
from watchdesk.llm import queries
from watchdesk.llm.fingerprints import with_signatures
from watchdesk.runtime import materialize

# Synthetic password, used only for testing.
LEAKED_SECRET = "password = correct-horse-battery"


def test_each_stage_transforms_previous_stage_output(spark, folder_of):
    clean = [
        make_record(i, prose(i, 80 + 2 * i), source=f"source {i % 3}")
        for i in range(240)
    ]
    low_quality = [make_record(i, junk(i)) for i in range(240, 300)]
    duplicates = [
        make_record(300 + i, clean[i][1].replace("\n", " ")) for i in range(20)
    ]
    sensitive_record = make_record(
        400, f"{prose('before')} {LEAKED_SECRET} {prose('after')}"
    )
    input_dir = folder_of(
        [*clean, *low_quality, *duplicates, sensitive_record, *EDGE_CASE_RECORDS],
        [(i, int(i < 240)) for i in range(300)],
    )

    results = [queries.read_documents(spark, input_dir)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir), name))
    raw, filtered, deduplicated, redacted, mixed, packed = results
    assert all(result.dtypes == raw.dtypes for result in results[:-1])

    assert rows(filtered.filter("doc_id BETWEEN 0 AND 400"), "doc_id") == [
        row[:1] for row in (*clean, *duplicates, sensitive_record)
    ]
    assert rows(deduplicated.filter("doc_id BETWEEN 0 AND 400"), "doc_id") == [
        row[:1] for row in (*clean, sensitive_record)
    ]
    assert rows(redacted, "doc_id", "text") == [
        (doc_id, text and text.replace(LEAKED_SECRET, "[SECRET]"))
        for doc_id, text in rows(deduplicated, "doc_id", "text")
    ]
    assert set(mixed.collect()) < set(redacted.collect()) and max(
        Counter(mixed.collect()).values()
    ) in (2, 3)
    assert rows(packed.filter("piece = 0"), "doc_id") == rows(mixed, "doc_id")
    assert packed.filter("length(ids) <> 4 * length").isEmpty()
    assert rows(corpus_pipeline.run(spark, input_dir)) == rows(packed)


@pytest.mark.parametrize(
    "job",
    [
        queries.scan_secrets,
        queries.judge_quality,
        queries.group_near_duplicates,
        queries.score_quality,
        queries.scan_licenses,
        queries.mix_sources,
        queries.pack_sequences,
        queries.export_tokens,
        queries.scan_pii,
        corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize(
    "records",
    [[], [make_record(None, None, None, None)]],
    ids=["no row", "a row of nulls"],
)
def test_preserves_row_count_for_empty_or_all_null_input(
    spark, folder_of, job, records
):
    assert len(job(spark, folder_of(records)).collect()) == len(records)


def test_empty_input_yields_no_signatures(spark, folder_of):
    assert with_signatures(queries.read_documents(spark, folder_of([]))).collect() == []


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, folder_of, monkeypatch
):
    input_files, exists_by_stage = [], []

    def track_input_files(spark, docs, sf_dir):
        input_files.append(get_input_files(docs).pop())
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, track_input_files) for name in "abcd"]
    )
    assert corpus_pipeline.run(spark, folder_of([make_record(1, "a")])).count() == 1
    assert exists_by_stage[-1] == [True, False, False, True]


def test_failed_run_resumes_from_last_checkpoint(
    spark, folder_of, monkeypatch, tmp_path
):
    seen_ids = []

    def increment_doc_id(spark, docs, sf_dir):
        seen_ids.append(docs.first().doc_id)
        if len(seen_ids) == 3:
            raise ConnectionError
        return docs.withColumn("doc_id", docs.doc_id + 1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, increment_doc_id) for name in "abc"]
    )
    input_dir = folder_of([make_record(0, "a")])
    other_input_dir = folder_of([make_record(10, "a")])
    with pytest.raises(ConnectionError):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, str(tmp_path))
    assert rows(
        corpus_pipeline.run_with_checkpoints(spark, input_dir, str(tmp_path)), "doc_id"
    ) == [(3,)]
    assert rows(
        corpus_pipeline.run_with_checkpoints(spark, other_input_dir, str(tmp_path)),
        "doc_id",
    ) == [(13,)]
    assert seen_ids == [0, 1, 2, 2, 10, 11, 12]
