"""Tests for source mixing: weighted targets, exponentially tilted sampling rates and integer copy counts."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    with_conflicting_columns,
    corpus,
    make_record,
)
from tests.support import assert_same_rows, rows
from watchdesk.llm import mixing, queries
from watchdesk.runtime import create_local_dataframe


def make_skewed_records() -> list[tuple]:
    rng = Random(0)
    counts = {"hot": 3000, "a": 500, "B": 250, "é": 400, "tiny": 5, "": 300, None: 420}
    sources = [source for source, count in counts.items() for _ in range(count)]
    sizes = [
        40 if i % 3 == 0 else int(rng.lognormvariate(3.5, 1))
        for i in range(len(sources))
    ]
    return [
        make_record(i, "w " * size, source=source)
        for i, (source, size) in enumerate(zip(sources, sizes))
    ]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, folder_of):
    # Weights 1, 2, 3, 1, 2 split 900 words. Capping "b" at 30 pushes "a" over its cap of 240, leaving 630 for a total weight of 4.
    sizes = {"B": 500, "a": 80, "b": 10, "😀": 200, None: 110}
    records = [
        make_record(i, "w " * size, source=source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    assert rows(
        queries.mix_sources(spark, folder_of(records)),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    ) == [
        (0, 500, 500, 157.5, 0),
        (1, 80, 80, 240, 240),
        (2, 10, 10, 30, 30),
        (3, 200, 200, 157.5, 200),
        (4, 110, 110, 315, 330),
    ]


def test_rates_are_tilted_by_size_and_copies_meet_targets_deterministically(spark):
    docs = corpus(spark, make_skewed_records())
    weights = mixing.assign_cyclic_weights(docs, (1, 2, 3))
    copy_counts = mixing.count_copies(docs, weights)
    assert rows(copy_counts) == rows(mixing.count_copies(docs.repartition(11), weights))

    for _, group in (
        copy_counts.join(docs, "doc_id").toPandas().groupby("source", dropna=False)
    ):
        target = group.target.iloc[0]
        assert (group.rate * group["size"]).sum() == pytest.approx(target, rel=2e-4)
        assert (group.copies * group["size"]).sum() == pytest.approx(target, rel=2e-3)
        assert (
            (np.floor(group.rate) <= group.copies)
            & (group.copies <= np.ceil(group.rate))
            & (group.copies <= 3)
        ).all()
        uncapped = group[(group.rate < 3) & (group["size"] > 0)]
        assert (
            uncapped.empty or np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-12
        )


def test_source_without_weight_or_words_has_zero_target(spark):
    texts = {"wanted": "a b", "unlisted": "a b c", "blank": None}
    docs = corpus(
        spark,
        [
            make_record(i, text, source=source)
            for i, (source, text) in enumerate(texts.items())
        ],
    )
    weights = create_local_dataframe(
        spark,
        [("wanted", 1.0), ("blank", 5.0), ("absent", 5.0)],
        "source string, weight double",
    )
    copy_counts = mixing.count_copies(docs, weights, budget=2.0, max_copies=4)
    assert rows(copy_counts, "doc_id", "target", "copies") == [
        (0, 8, 4),
        (1, 0, 0),
        (2, 0, 1),
    ]


def test_mix_sources_replicates_rows_by_copy_count(spark):
    docs = with_conflicting_columns(
        corpus(spark, make_skewed_records()[::10] + EDGE_CASE_RECORDS)
    )
    weights = mixing.assign_cyclic_weights(docs, (1, 2, 3))
    mixed = mixing.mix_sources(docs, weights)
    copy_counts = mixing.count_copies(docs, weights).collect()
    assert len(copy_counts) == docs.count()
    assert_same_rows(
        rows(mixed, "doc_id"),
        [(row.doc_id,) for row in copy_counts for _ in range(row.copies)],
    )
    assert mixed.dtypes == docs.dtypes and set(mixed.collect()) <= set(docs.collect())
