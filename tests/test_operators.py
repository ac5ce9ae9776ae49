"""Tests comparing generic operators with brute-force results on inputs that trigger skew handling."""

from __future__ import annotations

import itertools
import random
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    md5,
    sort_array,
    substring,
    when,
)

from tests.support import executed_plan, rows
from watchdesk.operators import sequences, similarity
from watchdesk.operators.components import connected_components
from watchdesk.operators.joins import flag_membership
from watchdesk.operators.validation import Rule, validate_rows
from watchdesk.runtime import create_local_dataframe


def test_validation_splits_rows_and_reports_all_violations(spark):
    df = create_local_dataframe(
        spark, [(0, None), (255, 1), (None, 1), (256, -1)], "code bigint, extra bigint"
    )
    valid_df, rejected_df = validate_rows(
        df, [Rule("code", 255), Rule("extra", 9, required=False)]
    )
    assert rows(valid_df) == [(0, None), (255, 1)]
    assert rows(rejected_df) == [
        (None, 1, "code is missing"),
        (
            256,
            -1,
            "code is not a whole number in 0..255; extra is not a whole number in 0..9",
        ),
    ]


def test_flag_membership_does_not_drop_or_duplicate_rows(spark):
    facts_df = create_local_dataframe(
        spark, [("a",), ("a",), ("b",), (None,)], "key string"
    )
    members_df = create_local_dataframe(spark, [("a",), ("a",), (None,)], "key string")
    flagged_df = flag_membership(facts_df, members_df, "key", "known")
    assert rows(flagged_df) == [(None, False), ("a", True), ("a", True), ("b", False)]


def test_skew_join_is_applied_between_aggregations_on_join_key(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    flagged_df = flag_membership(facts_df, spark.range(100).toDF("key"), "key", "known")
    assert "skew=true" in executed_plan(
        flagged_df.groupBy("key").agg(F.sum("id"), F.max("known"))
    )


@pytest.fixture
def sequence_rows():
    """Return skewed rows: about half share one key, and most of those share one timestamp."""
    choice = random.Random(1).choice
    keys = ["hot"] * 10 + list("abcdefghij")
    return [
        (choice(keys), choice([5, 5, 5, i % 9]), i, choice([None] * 20 + [i]))
        for i in range(600)
    ]


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize("sliced", [True, False])
def test_window_operators_match_python_reference(
    spark, request, sequence_rows, key, sliced
):
    if sliced:
        request.getfixturevalue("tiny_tasks")
    df = create_local_dataframe(
        spark, sequence_rows, "key string, time int, id int, value bigint"
    )
    order_cols = ["time", "id"]

    rows_by_key = {}
    expected_lag = []
    expected_last = []
    expected_sum = []
    for row_key, _, row_id, value in sorted(sequence_rows, key=lambda row: row[1:3]):
        preceding_rows = rows_by_key.setdefault(row_key if key else "", [])
        values = [value for _, value in preceding_rows if value is not None]
        expected_lag.append(
            (row_id, *(preceding_rows[-1] if preceding_rows else (None, None)))
        )
        expected_last.append((row_id, values[-1] if values else None))
        expected_sum.append((row_id, sum(values)))
        preceding_rows.append((row_id, value))

    lagged_df = sequences.with_lag(df, key, order_cols, ["id", "value"])
    assert lagged_df.columns == [*df.columns, "previous_id", "previous_value"]
    assert rows(lagged_df, "id", "previous_id", "previous_value") == sorted(
        expected_lag
    )
    assert rows(
        sequences.with_last_preceding_value(df, key, order_cols, col("value"), "last"),
        "id",
        "last",
    ) == sorted(expected_last)
    assert rows(
        sequences.with_preceding_sum(df, key, order_cols, col("value"), "total"),
        "id",
        "total",
    ) == sorted(expected_sum)


def test_hot_key_with_identical_timestamps_is_split_evenly(spark, monkeypatch):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 100)
    df = spark.range(90_000).select(
        "id", when(col("id") % 3 > 0, col("id")).otherwise(-1).alias("key")
    )
    sliced_df = sequences._split_hot_keys(
        df.withColumn("time", lit(0)), ["key"], ["time", "id"]
    )
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 9_000
    )


def test_window_operator_plans_scale_to_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(sequences, "SLICES_PER_PARTITION", 10_000)
    df = spark.range(20_000).withColumn("key", col("id") < 0)
    totals_df = sequences.with_preceding_sum(df, ["key"], ["id"], lit(1), "earlier")
    assert totals_df.filter(col("earlier") == col("id")).count() == 20_000
    lagged_df = sequences.with_lag(df, ["key"], ["id"], ["id"])
    assert lagged_df.filter(col("previous_id") == col("id") - 1).count() == 19_999


def generate_graph_cases():
    rng = random.Random(2)
    random_nodes = rng.sample(range(-(2**62), 2**62 - 1), 300)
    yield "ordered chain", list(itertools.pairwise(range(300)))
    yield "scattered chain", list(itertools.pairwise(random_nodes))
    yield "hub", [(150, node) for node in range(300)]
    yield "sparse", [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    yield "only loops", [(1, 1)]


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    "edges", [pytest.param(edges, id=name) for name, edges in generate_graph_cases()]
)
def test_connected_components_match_python_reference(spark, edges):
    expected: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        expected = [component for component in expected if not component & edge] + [
            edge.union(*(component for component in expected if component & edge))
        ]

    result_df = connected_components(
        create_local_dataframe(spark, edges, "src bigint, dst bigint")
    )
    components = (
        result_df.groupBy("root").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == sorted(map(sorted, expected))


@cache
def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


@pytest.mark.parametrize(
    "longest_ordinary, few", [(0, 0), (8, 0), (80, 0), (80, 25), (80, 200)]
)
def test_similar_pairs_match_brute_force_for_all_text_lengths(
    spark, monkeypatch, longest_ordinary, few
):
    monkeypatch.setattr(similarity, "FEW_TEXTS", few)
    monkeypatch.setattr(similarity, "LONGEST_ORDINARY_TEXT", longest_ordinary)
    rng = random.Random(3)
    texts = set()
    for length in [1, 2, 3, 5, 7, 8, 9, 12, 16, 23, 40]:
        original = "".join(rng.choices("аб😀", k=length))
        for _ in range(25):
            text = original
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(text) + 1)
                text = (
                    text[:position]
                    + rng.choice(["", "а", "в"])
                    + text[position + rng.randrange(2) :]
                )
            texts.add((length // 4, text or "в"))

    result_df = similarity.find_similar_pairs(
        create_local_dataframe(spark, texts, "block int, text string"), "block", "text"
    )
    pairs = (
        (a[0], a[1], b[1])
        for a, b in itertools.combinations(sorted(texts), 2)
        if a[0] == b[0]
    )
    expected = [
        (block, a, b, edit_distance(a, b))
        for block, a, b in pairs
        if edit_distance(a, b) <= 2
    ]
    assert rows(result_df) == expected
    assert len(expected) > 500


def test_common_prefix_does_not_cause_candidate_pair_explosion(spark):
    name = concat(
        lit("опытно-производственное объединение "),
        substring(md5(col("id").cast("string")), 1, 8),
    )
    signatures_df = similarity._deletion_signatures(
        spark.range(500).select(lit(0).alias("block"), name.alias("text"))
    )
    assert similarity._join_on_signature(signatures_df, signatures_df).count() < 500
