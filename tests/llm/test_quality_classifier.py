"""Tests for the quality classifier: gradients, held-out accuracy and scoring of long texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    with_conflicting_columns,
    corpus,
    junk,
    make_records,
    prose,
)
from tests.support import rows
from watchdesk.llm import byte_network, quality_classifier, queries
from watchdesk.llm.byte_network import ByteNetwork, split_into_chunks
from watchdesk.runtime import create_local_dataframe

LABELS = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)]
RECORDS = make_records(
    (prose if label else junk)(doc_id, 30 + doc_id) for doc_id, label in LABELS
)


@pytest.fixture(scope="module")
def model(spark) -> ByteNetwork:
    labels_df = create_local_dataframe(spark, LABELS, "doc_id bigint, quality int")
    return quality_classifier.fit_quality_model(corpus(spark, RECORDS), labels_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in byte_network._init_weights(rng).items()
    }
    chunks = np.concatenate(
        [split_into_chunks(text.encode()) for text in (prose(0), "short")]
    )
    batch = (
        chunks,
        np.arange(len(chunks)) % 2,
        rng.random((len(chunks), byte_network.FILTERS)),
    )
    loss, gradients = byte_network.compute_loss_and_gradients(weights, *batch)
    for name, values in weights.items():
        perturbation = 1e-7 * rng.normal(size=values.shape)
        perturbed_loss, _ = byte_network.compute_loss_and_gradients(
            weights | {name: values + perturbation}, *batch
        )
        assert perturbed_loss - loss == pytest.approx(
            np.sum(gradients[name] * perturbation), rel=1e-3
        )


@pytest.mark.parametrize("length", [5, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_sliding_window(length):
    text = np.random.default_rng(length).bytes(length)
    width = byte_network.FILTER_WIDTH
    chunks = [chunk.tobytes() for chunk in split_into_chunks(text)]
    assert all(
        any(text[start : start + width] in chunk for chunk in chunks)
        for start in range(length)
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    scored_df = queries.score_quality(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert held_out[held_out.quality == 1].predicted.mean() >= 0.97
    assert held_out[held_out.quality == 0].predicted.mean() <= 0.2


def test_junk_after_long_clean_prefix_lowers_score(model):
    prefix = prose("opening", 3000)
    clean_score, noisy_score = model.score(
        [prefix.encode(), (prefix + junk(0, 20_000)).encode()]
    )
    assert clean_score > 0.9 and noisy_score < 0.3


def test_drop_low_quality_keeps_clean_rows_and_all_columns(spark, model):
    docs_df = with_conflicting_columns(
        corpus(
            spark,
            make_records(
                [*map(prose, range(1000, 1040)), *map(junk, range(1000, 1020))]
            ),
        )
    )
    assert rows(quality_classifier.drop_low_quality(docs_df, model)) == rows(
        docs_df.where("doc_id < 40")
    )


def test_held_out_labels_do_not_leak_and_edge_cases_are_scored(
    spark, folder_of, monkeypatch
):
    monkeypatch.setattr(byte_network, "TRAINING_STEPS", 30)
    held_out_ids = {
        row[0]
        for row in RECORDS + EDGE_CASE_RECORDS
        if row[0] is not None and zlib.crc32(b"%d" % row[0]) % 5 == 0
    }
    invalid_labels = [(None, 1), (9001, None), (9003, 0), (9003, 1), (123_456, 0)]
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in LABELS
    ] + invalid_labels
    source_dirs = (
        folder_of(RECORDS + EDGE_CASE_RECORDS, labels)
        for labels in (LABELS, flipped_labels)
    )
    baseline_rows, flipped_rows = (
        rows(queries.score_quality(spark, source_dir)) for source_dir in source_dirs
    )
    assert baseline_rows == flipped_rows and len(baseline_rows) == len(
        RECORDS + EDGE_CASE_RECORDS
    )
    for doc_id, is_held_out, score, predicted in baseline_rows:
        assert (
            is_held_out is (doc_id in held_out_ids)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.5), ([(doc_id, 1) for doc_id in range(50)], 0.9)],
    ids=["none", "all good"],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    labels_df = create_local_dataframe(spark, labels, "doc_id bigint, quality int")
    fitted_model = quality_classifier.fit_quality_model(
        corpus(spark, RECORDS), labels_df, examples_per_label=8
    )
    assert fitted_model.score([b"", junk(0).encode()]) == pytest.approx([score, score])
