"""Tests that signature collision rates match the weighted Jaccard similarity of the texts' word counts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    with_conflicting_columns,
    corpus,
    make_records,
    prose,
)
from tests.support import assert_same_rows, executed_plan, rows
from watchdesk.llm import fingerprints
from watchdesk.llm.fingerprints import as_hex, likeness, with_signatures

# Pairs of word count vectors. The first three pairs have the same words and differ only in their weights.
PAIRS = [
    ([1], [4]),
    ([30, 2], [3, 20]),
    ([100, 1, 1], [80, 1, 2]),
    ([1] * 40 + [0] * 20, [0] * 20 + [1] * 40),
    ([5, 0], [0, 5]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    num_vocabularies = 60
    texts = [
        "".join(
            f"w{vocabulary_id}.{word_id} " * count
            for word_id, count in enumerate(counts)
        )
        for pair in PAIRS
        for counts in pair
        for vocabulary_id in range(num_vocabularies)
    ]
    signature_rows = rows(
        with_signatures(corpus(spark, make_records(texts))), "doc_id", "signature"
    )
    samples = np.array([signature for _, signature in signature_rows]).reshape(
        len(PAIRS), 2, -1
    )
    for (left_counts, right_counts), (left_samples, right_samples) in zip(
        PAIRS, samples, strict=True
    ):
        similarity = sum(map(min, left_counts, right_counts)) / sum(
            map(max, left_counts, right_counts)
        )
        standard_error = math.sqrt(similarity * (1 - similarity) / len(left_samples))
        assert (
            abs(np.mean(left_samples == right_samples) - similarity)
            <= 4 * standard_error + 1e-3
        )


def test_candidate_pruning_does_not_change_signatures(spark, monkeypatch):
    docs = corpus(spark, make_records(prose(i, 20 * i) for i in range(100)))
    rows_with_pruning = rows(with_signatures(docs))
    monkeypatch.setattr(fingerprints, "HOPELESS_BID", math.inf)
    assert rows(with_signatures(docs)) == rows_with_pruning


def test_rows_are_preserved_and_equal_bags_of_words_share_a_signature(spark):
    docs = with_conflicting_columns(
        corpus(spark, make_records(["b a\na", " a a b"]) + EDGE_CASE_RECORDS)
    ).coalesce(1)
    signatures_df = with_signatures(docs.withColumn("original", col("text")))
    assert_same_rows(
        signatures_df.drop("signature", "original").collect(),
        docs.drop("text").collect(),
    )
    assert not re.search("Python|Arrow", executed_plan(signatures_df))

    signature = col("signature")
    results = signatures_df.select(
        "original", as_hex(signature), likeness(signature, signature)
    ).collect()
    bag_signatures = {
        (frozenset(Counter((text or "").encode().split()).items()), digest)
        for text, digest, _ in results
    }
    assert (
        len(bag_signatures)
        == len({bag for bag, _ in bag_signatures})
        == len({digest for _, digest in bag_signatures})
    )
    assert all(
        re.fullmatch("[0-9a-f]{256}", digest) and similarity == 1
        for _, digest, similarity in results
    )


def test_with_signatures_accepts_text_only_dataframe(spark):
    assert (
        with_signatures(
            corpus(spark, make_records(["a", "a", None])).select("text"), samples=4
        ).count()
        == 3
    )
