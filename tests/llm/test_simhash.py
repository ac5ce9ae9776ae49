"""Tests that SimHash clusters match a brute-force pairwise comparison, including when buckets are split."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    with_conflicting_columns,
    corpus,
    make_records,
    prose,
)
from tests.support import assert_same_rows, rows
from watchdesk.llm import queries, simhash
from watchdesk.runtime import ScratchSpace, create_local_dataframe

NEAR_DUPLICATES = make_records(
    f"{prose(i % 6, 600)} {prose(i, i // 6)}" for i in range(120)
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def merged(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            union = components[src] | components[dst]
            components |= dict.fromkeys(union, union)
    return components


def cluster_by_brute_force(fingerprints, radius: int = 3) -> dict[int, frozenset]:
    return merged(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= radius
        ),
    )


def reference_report(records: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in records
    ]
    clusters = cluster_by_brute_force(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                {
                    other_id
                    for other_id, other in doc_fingerprints
                    if other in clusters[fingerprint]
                }
                - {None},
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize(
    "fixed", [0, simhash.build_covering_masks(0, 3)[4], 2**64 - 2**5]
)
def test_any_three_free_bits_are_excluded_by_some_mask(fixed):
    masks = simhash.build_covering_masks(fixed, 3)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert len(masks) == 15 and all(mask & fixed == fixed != mask for mask in masks)
    assert all(
        any(mask & sum(bits) == 0 for mask in masks)
        for bits in combinations(free_bits, 3)
    )


@pytest.mark.parametrize("max_bucket, radius", [(2048, 3), (16, 3), (8, 1)])
def test_connected_components_match_brute_force(spark, monkeypatch, max_bucket, radius):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = Random(0)
    centers = {
        rng.getrandbits(64): rng.sample(range(64), num_varying_bits)
        for num_varying_bits in (9, 24, 64)
    }
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(8)))
        for center, bits in centers.items()
        for _ in range(300)
    }
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    with ScratchSpace(spark) as scratch:
        edges = simhash.find_near_duplicate_edges(
            create_local_dataframe(
                spark, zip(signed_fingerprints), "fingerprint bigint"
            ),
            radius,
            scratch,
        ).collect()
    assert merged(
        fingerprints, [(src % 2**64, dst % 2**64) for src, dst in edges]
    ) == cluster_by_brute_force(fingerprints, radius)


@pytest.mark.usefixtures("tiny_tasks")
def test_report_matches_reference_implementation(spark, folder_of):
    expected = reference_report(NEAR_DUPLICATES + EDGE_CASE_RECORDS)
    assert_same_rows(
        queries.group_near_duplicates(
            spark, folder_of(NEAR_DUPLICATES + EDGE_CASE_RECORDS)
        ).collect(),
        expected,
    )
    assert len({row[2] for row in expected}) + 20 < len({row[1] for row in expected})


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, NEAR_DUPLICATES + EDGE_CASE_RECORDS)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    representatives = {
        row
        for row in reference_report(NEAR_DUPLICATES + EDGE_CASE_RECORDS)
        if row[0] == row[2]
    }
    assert_same_rows(
        rows(deduplicated_df, "doc_id"), [row[:1] for row in representatives]
    )
    assert deduplicated_df.dtypes == docs_df.dtypes and set(
        deduplicated_df.collect()
    ) <= set(docs_df.collect())


def test_deduplication_requires_only_doc_id_and_text(spark):
    docs_df = corpus(spark, make_records(["a b c", "A  b\nc", "d"])).select(
        "doc_id", "text"
    )
    assert rows(simhash.drop_near_duplicates(docs_df)) == [(0, "a b c"), (2, "d")]
