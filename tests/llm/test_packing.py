"""Tests that packing is lossless, avoids unnecessary splits and uses a near-optimal number of sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_RECORDS, corpus, make_records, prose
from tests.support import assert_same_rows, rows
from watchdesk.llm import packing, queries
from watchdesk.llm.configuration_lp import find_best_configurations, plan_sequences
from watchdesk.llm.tokens import resolve_tokenizer_path


def count_planned_sequences(histogram: dict[int, int], capacity: int = 1024) -> int:
    plan = plan_sequences(histogram, capacity)
    planned_histogram = Counter()
    for configuration, count in plan.items():
        assert 0 < sum(configuration) <= capacity
        for length in configuration:
            planned_histogram[length] += count
    assert planned_histogram == histogram
    return sum(plan.values())


def assert_contiguous_packing(pieces: list, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )


def test_knapsack_matches_brute_force_search():
    prices = np.random.default_rng(0).random(21) * np.arange(21)
    lengths = [3, 4, 7, 9, 12, 20]
    feasible_configs = [
        config
        for size in range(1, 7)
        for config in combinations_with_replacement(lengths, size)
        if sum(config) <= 20
    ]
    for length, best_config in zip(
        lengths, find_best_configurations(prices, np.array(lengths)), strict=True
    ):
        assert length in best_config and sum(best_config) <= 20
        max_price = max(
            prices[list(config)].sum()
            for config in feasible_configs
            if length in config
        )
        assert prices[list(best_config)].sum() == pytest.approx(max_price)


@pytest.mark.parametrize(
    "histogram, least",
    [
        ({}, 0),
        ({1: 1}, 1),
        ({1024: 5, 1: 2049}, 8),
        ({513: 10**10}, 10**10),
        ({513: 600, 258: 600, 257: 600, 254: 1200}, 900),
    ],
    ids=["nothing", "one token", "extremes", "no two fit", "greedy packing needs 1100"],
)
def test_plan_matches_known_optimum(histogram, least):
    assert count_planned_sequences(histogram) == least


@pytest.mark.parametrize("pieces, copies", [(1000, 1), (20_000, 1), (20_000, 10**6)])
def test_plan_is_near_optimal_for_typical_lengths_at_any_scale(pieces, copies):
    lengths = np.random.default_rng(1).lognormal(6.5, 1, pieces).astype(int) % 1024 + 1
    histogram = {
        length: count * copies for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_planned_sequences(histogram) <= 1.001 * copies * lengths.sum() / 1024 + 2
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_sequences({9: 1}, 8)


def test_pieces_match_reference_token_ids_chunked_from_the_end(spark, folder_of):
    boundary_texts = ["a" + " a" * num_words for num_words in (1021, 1022, 1023, 2046)]
    records = (
        make_records([*boundary_texts, *(prose(i, 5 * i) for i in range(120))])
        + EDGE_CASE_RECORDS
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text, *_ in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(ids), 0, -1024))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )

    packed = queries.pack_sequences(spark, folder_of(records)).collect()
    assert_same_rows([piece[:5] for piece in packed], expected)
    assert_contiguous_packing(packed, 1024)


def test_packing_round_trips_texts_regardless_of_partitioning(spark):
    texts = list(map(prose, range(150)))
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = packing.tokenize_into_pieces(
        corpus(spark, make_records(texts)), tokenizer_path, 2, 32
    )
    packed = packing.pack_pieces(pieces, 32)
    assert packed.filter("length = 32").count() > 3 * packing.MIN_PIECES_PER_BUCKET
    assert rows(packed) == rows(packing.pack_pieces(pieces.repartition(7), 32))
    assert_contiguous_packing(packed.collect(), 32)

    sequences = dict(rows(packing.assemble_sequences(packed), "sequence_id", "ids"))
    tokens_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in rows(
        packed, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert (
        Tokenizer.from_file(tokenizer_path).decode_batch(
            [ids[:-1] for ids in tokens_by_doc.values()]
        )
        == texts
    )


@pytest.mark.parametrize("doc_id", ["7L", "CAST(NULL AS bigint)"])
def test_hot_doc_id_does_not_skew_partitions(spark, set_conf, doc_id):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pieces = spark.range(8000).selectExpr(
        f"{doc_id} AS doc_id", "0 AS piece", "16L AS length", "id AS ids_crc32"
    )
    packed = (
        packing.pack_pieces(pieces, 32)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_contiguous_packing(packed, 32)
    assert (
        len(packed) == 8000
        and max(Counter(piece.task for piece in packed).values()) < 8000 / 3
    )
