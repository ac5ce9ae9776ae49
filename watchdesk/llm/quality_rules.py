"""Unsupervised quality rules: fixed length and repetition checks, plus outlier detection per language and source.

Uses only built-in Spark functions. Text is not shuffled as long as the estimates can be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from watchdesk.llm.columns import WORD, let, empty_if_null, words
from watchdesk.llm.robust_covariance import (
    estimate_robust_covariance,
    squared_mahalanobis_distance,
)
from watchdesk.operators.joins import join_dimension
from watchdesk.runtime import ScratchSpace, materialize, with_computed_once

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

# Maps each feature expression, transformed to be approximately normal, to its minimum scale. Most texts have no
# symbols or duplicate lines, so the minimum prevents a single occurrence from making a text an outlier.
FEATURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.08,
    "sqrt(n_symbols / (word_chars + 1))": 0.03,
    "sqrt(n_capitals / (word_chars + 1))": 0.06,
    "sqrt((word_chars - n_letters) / (word_chars + 1))": 0.07,
    "sqrt(n_dup_lines / (n_lines + 1))": 0.15,
    "sqrt(n_repeat_words / (n_words + 1))": 0.15,
}


@dataclass(frozen=True)
class Limits:
    """Thresholds a text must meet to pass the quality rules.

    A source with fewer than ``min_peers`` distinct texts in a language falls back to the language-level estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 7.0
    min_peers: int = 30


def evaluate_quality(docs: DataFrame, thresholds: Limits = Limits()) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` fields, ``base_failed``, ``distance`` and ``kept`` for each row.

    ``base_failed`` flags texts that are too short (including null and empty ones) or too repetitive. The remaining
    texts are used to fit a robust center and covariance per language and source, counting duplicates once. A text
    is kept if its Mahalanobis ``distance`` is at most ``max_distance``. A null language or source is its own group.
    """
    stats_df = materialize(
        _with_text_statistics(docs, col("doc_id"), thresholds), "text_statistics"
    )
    return _apply_thresholds(stats_df, _estimate_peer_statistics(stats_df), thresholds)


def drop_unusual(docs: DataFrame, thresholds: Limits = Limits()) -> DataFrame:
    """Keep the rows that pass ``evaluate_quality``, preserving all columns.

    Text statistics are computed twice to avoid the shuffle of joining the results back to the texts.
    """
    estimates = _estimate_peer_statistics(
        _with_text_statistics(docs, col("doc_id"), thresholds)
    )
    return (
        _apply_thresholds(
            _with_text_statistics(docs, struct("*").alias("row"), thresholds),
            estimates,
            thresholds,
        )
        .filter("kept")
        .select("row.*")
    )


def text_statistics(text: Column) -> Column:
    """Return a ``statistics`` struct of counts over the whole text.

    ``word_chars`` counts the code points in words. Only lines containing a word are counted, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a repeated trigram.
    """
    text = empty_if_null(text)

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_statistics(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": count_chars(SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_lines": size(lines),
            "n_letters": count_chars(r"\p{L}"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda all_words: let(
            lines_with_words, lambda lines: build_statistics(all_words, lines)
        ),
    ).alias("statistics")


def _with_text_statistics(
    docs: DataFrame, passthrough_col: Column, thresholds: Limits
) -> DataFrame:
    input_df = docs.select(passthrough_col, "lang", "source", "text")
    stats_df = with_computed_once(input_df, text_statistics(col("text"))).select(
        "*", "statistics.*"
    )
    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | is_repetitive
    return stats_df.drop("text", "statistics").withColumn("base_failed", base_failed)


def _feature_vector() -> Column:
    return array(*map(expr, FEATURES)).alias("x")


def _peer_group_keys() -> tuple[Column, Column]:
    """Return the grouping keys for the (language, source) level and the language level."""
    return to_json(array("lang", "source")), to_json(array("lang"))


def _estimate_peer_statistics(stats_df: DataFrame) -> DataFrame:
    group_key = explode(array(*_peer_group_keys())).alias("group")
    features_df = stats_df.filter(~col("base_failed")).select(
        group_key, _feature_vector()
    )
    with ScratchSpace(stats_df.sparkSession) as scratch:
        points = scratch.keep(features_df.distinct(), "statistic_vectors")
        return materialize(
            estimate_robust_covariance(points, list(FEATURES.values()), scratch),
            "usual_statistics",
        )


def _apply_thresholds(
    stats_df: DataFrame, estimates: DataFrame, thresholds: Limits
) -> DataFrame:
    source_key, language_key = _peer_group_keys()
    features_df = stats_df.select("*", _feature_vector(), source_key.alias("group"))
    with_group_size = join_dimension(
        features_df, estimates.select("group", "size"), "group"
    )
    with_peer_group = with_group_size.withColumn(
        "group",
        when(col("size") >= thresholds.min_peers, source_key).otherwise(language_key),
    )
    scored_df = join_dimension(with_peer_group.drop("size"), estimates, "group").select(
        *stats_df.drop("lang", "source").columns,
        sqrt(squared_mahalanobis_distance(len(FEATURES))).alias("distance"),
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= thresholds.max_distance)
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""

    def build_ngram(first_word: Column, start: Column) -> Column:
        phrase = concat_ws(
            " ",
            first_word,
            *(all_words[start + offset] for offset in range(1, WINDOW_WORDS)),
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["phrase"] == get(sorted_ngrams, i - 1)["phrase"]) | (
                ngram["phrase"] == get(sorted_ngrams, i + 1)["phrase"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts,
            lambda start: array(*(start + offset for offset in range(WINDOW_WORDS))),
        )
        return size(array_distinct(flatten(positions)))

    first_words = F.slice(
        all_words, 1, greatest(size(all_words) - (WINDOW_WORDS - 1), lit(0))
    )
    return let(sort_array(transform(first_words, build_ngram)), count_covered_words)
