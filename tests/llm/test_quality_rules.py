"""Tests for text statistics, robust covariance estimation and rule-based quality filtering."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    with_conflicting_columns,
    corpus,
    junk,
    make_records,
    prose,
    make_record,
)
from tests.support import assert_same_rows, executed_plan, rows
from watchdesk.llm import quality_rules, queries
from watchdesk.llm.robust_covariance import estimate_robust_covariance
from watchdesk.runtime import ScratchSpace, materialize, create_local_dataframe


def reference_text_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_statistics_match_reference_implementation(spark, folder_of):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices([*"ab#<😀\xa0\t\r", " ", " ", "\n", "\n"], k=2 * i))
        for i in range(250)
    ]
    half_repeated_texts = [
        " ".join(map(str, [*range(25), *range(25), *range(100, stop)]))
        for stop in (149, 150)
    ]
    records = make_records(random_texts + half_repeated_texts) + EDGE_CASE_RECORDS
    report_df = queries.judge_quality(spark, folder_of(records))
    report_rows = report_df.collect()
    assert_same_rows(
        [row[:7] for row in report_rows],
        [
            (doc_id, *reference_text_statistics(text or ""))
            for doc_id, text, *_ in records
        ],
    )
    assert all(row.kept is False for row in report_rows if row.base_failed)
    assert all(row.kept is not None for row in report_rows)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", executed_plan(report_df))


def test_covariance_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    center = np.array([5.0, -2.0, 0.0])
    covariance = np.array([[4.0, 1.5, 0.0], [1.5, 1.0, 0.2], [0.0, 0.2, 0.5]])
    contaminated = np.vstack(
        [
            rng.multivariate_normal(center, covariance, 4000),
            rng.normal(12, 0.3, (1000, 3)),
        ]
    )
    groups = {
        "clean": rng.multivariate_normal(-center, covariance, 5000),
        "spoiled": contaminated,
        "lone": np.ones((1, 3)),
    }
    vectors = [(name, x) for name, samples in groups.items() for x in samples.tolist()]
    points_df = create_local_dataframe(spark, vectors, "group string, x array<double>")

    with ScratchSpace(spark) as scratch:
        estimates = {
            row.group: row
            for row in estimate_robust_covariance(
                points_df, [0.01] * 3, scratch
            ).collect()
        }
    covariances = {
        name: np.linalg.inv(np.reshape(row.precision, (3, 3)))
        for name, row in estimates.items()
    }
    assert np.allclose(estimates["clean"].center, -center, atol=0.15) and np.allclose(
        covariances["clean"], covariance, atol=0.3
    )
    assert np.allclose(estimates["spoiled"].center, center, atol=0.15)
    assert np.allclose(
        covariances["spoiled"] / covariances["spoiled"][0, 0],
        covariance / covariance[0, 0],
        atol=0.05,
    )
    assert estimates["lone"].center == [1, 1, 1] and np.allclose(
        covariances["lone"], 1e-4 * np.eye(3)
    )


def test_outliers_are_detected_per_source(spark):
    clean_records = make_records(
        [prose(i, 60 + i) for i in range(200)] + [prose("copied")] * 400
    )
    outliers = [make_record(1000 + i, junk(i)) for i in range(24)]
    markup_inliers = [
        make_record(2000 + i, junk(4 * i), source="markup") for i in range(35)
    ]
    small_source_records = [
        make_record(3000, prose("tiny"), source=None),
        make_record(3001, junk(400), source=None),
    ]
    evaluated_df = quality_rules.evaluate_quality(
        corpus(spark, clean_records + outliers + markup_inliers + small_source_records)
    )
    assert rows(evaluated_df.filter("NOT kept"), "doc_id") == [
        (row[0],) for row in (*outliers, small_source_records[1])
    ]


def test_filter_preserves_all_columns_without_shuffling_text(spark):
    valid_records = make_records(map(prose, range(60))) + [
        row
        for row in EDGE_CASE_RECORDS
        if not reference_text_statistics(row[1] or "")[-1]
    ]
    invalid_records = make_records(map(junk, range(8)), 1000) + [
        row for row in EDGE_CASE_RECORDS if row not in valid_records
    ]
    filtered_df = quality_rules.drop_unusual(
        materialize(
            with_conflicting_columns(corpus(spark, valid_records + invalid_records)),
            "documents",
        )
    )
    expected_df = with_conflicting_columns(corpus(spark, valid_records))
    assert filtered_df.dtypes == expected_df.dtypes
    assert_same_rows(filtered_df.collect(), expected_df.collect())
    assert "hashpartitioning" not in executed_plan(filtered_df)
