"""Similarity self-join that finds texts within edit distance 2 without comparing all pairs in large blocks.

In small blocks, pairwise comparison is cheapest. In large blocks, candidate pairs come from a join on *signatures*,
hashes of the parts of a text that can remain after two edits. Each signature is shuffled with only its text's
hash, not the text itself. Both signature schemes use the whole text and have no false negatives.

- Deletion signatures, for shorter texts, cover every way to delete up to two characters. Candidates are at most
  four edits apart, so the cost scales with the output size even when the texts are very similar.
- Segment signatures are for long texts, which would have too many deletion variants. Each text is split into
  ``NUM_SEGMENTS`` segments, of which two edits affect at most two. The remaining prefix, middle and suffix appear
  unchanged in the other text, although the middle may be slightly shifted.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from watchdesk.operators.joins import join_dimension
from watchdesk.runtime import repartition_for_fanout, with_computed_once

MAX_EDIT_DISTANCE = 2
# Up to this block size, a text needs fewer pairwise comparisons than it would have signatures.
FEW_TEXTS = 200
LONGEST_ORDINARY_TEXT = 80
NUM_SEGMENTS = 8

_EDITED_SEGMENT_PAIRS = list(combinations(range(NUM_SEGMENTS), 2))

# Feasible combinations of how much shorter the other text is and how far its middle is shifted left.
_ALIGNMENTS = [
    (length_diff, shift)
    for length_diff in range(MAX_EDIT_DISTANCE + 1)
    for shift in range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDIT_DISTANCE
]


def find_similar_pairs(texts: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Return similar pairs within each block as ``(<block_col>, text_a, text_b, distance)`` with ``text_a < text_b``.

    ``texts`` should already be deduplicated by block and text.
    """
    df = texts.select(block_col, text_col).toDF("block", "text")
    counted_df = join_dimension(df, df.groupBy("block").count(), "block")
    small_blocks_df = repartition_for_fanout(
        counted_df.filter(col("count").between(2, FEW_TEXTS)).drop("count"), "block"
    )
    pairs_df = (
        small_blocks_df.toDF("block", "text_a")
        .join(small_blocks_df.toDF("block", "text_b"), "block")
        .filter("text_a < text_b")
    )
    candidates_df = pairs_df.union(
        _candidates_by_signature(
            counted_df.filter(col("count") > FEW_TEXTS).drop("count")
        )
    )
    distances_df = with_computed_once(
        candidates_df,
        levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return distances_df.filter(col("distance") > 0).withColumnRenamed(
        "block", block_col
    )


def _candidates_by_signature(texts: DataFrame) -> DataFrame:
    df = repartition_for_fanout(texts)
    length = F.length("text")
    deletion_signatures_df = _deletion_signatures(
        df.filter(length <= LONGEST_ORDINARY_TEXT)
    )
    long_texts_df = df.filter(length > LONGEST_ORDINARY_TEXT - MAX_EDIT_DISTANCE)
    matches_df = _join_on_signature(
        deletion_signatures_df, deletion_signatures_df
    ).union(
        _join_on_signature(
            _segment_signatures(long_texts_df, [(0, 0)]),
            _segment_signatures(long_texts_df, _ALIGNMENTS),
        )
    )
    lookup_df = df.select(_text_id(), "block", "text")
    pairs_df = (
        matches_df.distinct()
        .join(lookup_df, "id")
        .join(lookup_df.toDF("other_id", "block", "other"), ["other_id", "block"])
    )
    return pairs_df.selectExpr(
        "block", "least(text, other) AS text_a", "greatest(text, other) AS text_b"
    )


def _text_id() -> Column:
    return xxhash64("block", "text").alias("id")


def _hash_keys(texts: DataFrame) -> DataFrame:
    return texts.select(_text_id(), xxhash64("block").alias("block"), "text")


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores the signature fan-out and could trigger a broadcast.
    matches_df = left.join(
        right.withColumnRenamed("id", "other_id").hint("merge"), "signature"
    ).filter("id <> other_id")
    return matches_df.selectExpr(
        "least(id, other_id) AS id", "greatest(id, other_id) AS other_id"
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash every variant formed by deleting up to ``MAX_EDIT_DISTANCE`` characters, from left to right."""
    variant, position = col("rest"), col("place")
    variants_df = (
        _hash_keys(texts).withColumnRenamed("text", "rest").withColumn("place", lit(1))
    )
    for _ in range(MAX_EDIT_DISTANCE):
        # Deleting just past the end is a no-op. In a run of identical characters, deleting the first is enough.
        positions_df = variants_df.withColumn(
            "place", explode(sequence(position, F.length(variant) + 1))
        )
        is_run_start = (position == 1) | (
            substring(variant, position, 1) != substring(variant, position - 1, 1)
        )
        variants_df = positions_df.filter(is_run_start).withColumn(
            "rest", overlay(variant, lit(""), position, 1)
        )
    return variants_df.select("id", xxhash64("block", variant).alias("signature"))


def _segment_signatures(
    texts: DataFrame, alignments: list[tuple[int, int]]
) -> DataFrame:
    """Hash the unedited prefix, middle and suffix for each alignment and each pair of edited segments."""
    other_length = F.length("text") + col("shorter")

    def segment_start(segment: Column) -> Column:
        return floor(segment * other_length / NUM_SEGMENTS).cast("int")

    first, second = col("first"), col("second")
    prefix = F.left("text", segment_start(first))
    middle = substring(
        "text",
        segment_start(first + 1) - col("shift") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right("text", other_length - segment_start(second + 1))
    return (
        _hash_keys(texts)
        .select("*", _explode_pairs(alignments).alias("shorter", "shift"))
        .select("*", _explode_pairs(_EDITED_SEGMENT_PAIRS).alias("first", "second"))
        .select(
            "id",
            xxhash64(
                "block", other_length, first, second, prefix, middle, suffix
            ).alias("signature"),
        )
    )


def _explode_pairs(pairs: list[tuple[int, int]]) -> Column:
    return inline(expr(f"array({', '.join(f'struct{pair}' for pair in pairs)})"))
