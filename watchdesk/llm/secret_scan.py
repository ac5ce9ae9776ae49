"""Detect secrets in text: credentials that match known patterns, and tokens indistinguishable from random.

Every long token that matches an encoding is scored with the tests in ``randomness``. The Benjamini-Hochberg
procedure then determines, across the whole corpus, which tokens are *not* random; the rest are treated as secrets.
The false discovery rate therefore controls the costly error: real keys classified as harmless. The procedure runs
separately per power-of-two length bucket, since test power and the proportion of ordinary words depend on length.

Uses only built-in Spark functions. The corpus is scanned twice and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    exp,
    explode_outer,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
)

from watchdesk.llm import randomness
from watchdesk.llm.columns import constant, let, find_match_spans, empty_if_null
from watchdesk.llm.redaction import redact
from watchdesk.runtime import with_computed_once

# Known credential patterns. An assignment is flagged, starting at its keyword, if its value (group 2) is long enough.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_PATTERN = r"[0-9a-f]{16,}"
RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

# P-values are rounded up to discrete levels, which keeps the procedure valid and lets it run on a bounded histogram.
LEVELS_PER_NAT = 16
MAX_LEVEL = 50 * LEVELS_PER_NAT
LENGTH_CLASSES = 32


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.02) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start, then ``KINDS`` order.

    Offsets are zero-based code points, end exclusive. Spans of different kinds may overlap. Null text has no spans.
    """
    spans = find_secret_spans(
        col("text"), compute_nonrandomness_thresholds(docs, false_discovery_rate)
    )
    return with_computed_once(docs.select("doc_id", "text"), spans.alias("spans")).drop(
        "text"
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", false_discovery_rate: float = 0.02
) -> DataFrame:
    """Replace each secret with ``marker`` and recompute ``n_chars`` for changed texts, keeping all rows and columns.

    Overlapping secrets share one marker. Null text stays null.
    """
    return redact(
        docs,
        find_secret_spans(
            col("text"), compute_nonrandomness_thresholds(docs, false_discovery_rate)
        ),
        marker,
    )


def compute_nonrandomness_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> list[int]:
    """Return, for each length bucket, the minimum level at which a token is classified as non-random (not a key)."""
    tokens = docs.select(
        explode_outer(regexp_extract_all("text", lit(TOKEN_PATTERN), 0)).alias("token")
    )
    scored_tokens = with_computed_once(
        tokens, _nonrandomness_score(col("token")).alias("level")
    ).filter(col("level").isNotNull())
    histogram = scored_tokens.groupBy(
        _length_bucket(col("token")).alias("length_class"), "level"
    ).count()

    bucket_window = Window.partitionBy("length_class")
    rank_fraction = F.sum("count").over(bucket_window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(bucket_window)
    ranked_df = histogram.withColumn("allowed", false_discovery_rate * rank_fraction)
    significant_df = ranked_df.filter(
        exp(-col("level") / LEVELS_PER_NAT) <= col("allowed")
    )
    thresholds = dict(
        significant_df.groupBy("length_class").agg(F.min("level")).collect()
    )
    return [
        thresholds.get(length_class, MAX_LEVEL + 1)
        for length_class in range(LENGTH_CLASSES)
    ]


def find_secret_spans(text: Column, thresholds: list[int]) -> Column:
    """Return the secret spans in a text, given the corpus thresholds from ``compute_nonrandomness_thresholds``."""
    text = empty_if_null(text)
    threshold_array = constant(thresholds, "array<int>")
    spans_by_kind = {
        "assign": F.filter(
            find_match_spans(text, ASSIGNMENT_PATTERN),
            lambda match: length(regexp_extract(match["found"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH,
        ),
        "access": find_match_spans(text, ACCESS_KEY_PATTERN),
        "hex": find_match_spans(text, HEX_PATTERN),
        "random": F.filter(
            find_match_spans(text, TOKEN_PATTERN),
            lambda match: _nonrandomness_score(match["found"])
            < threshold_array[_length_bucket(match["found"])],
        ),
    }

    def build_sort_keys(kind: str) -> Column:
        rank = lit(KINDS.index(kind))
        return transform(
            spans_by_kind[kind], lambda match: array(match["start"], rank, match["end"])
        )

    return transform(
        sort_array(concat(*map(build_sort_keys, KINDS))),
        lambda span: struct(
            lit(list(KINDS))[span[1]].alias("kind"),
            span[0].alias("start"),
            span[2].alias("end"),
        ),
    )


def _length_bucket(token: Column) -> Column:
    return log2(length(token) + 0.5).cast("int")


def _nonrandomness_score(token: Column) -> Column:
    """Return the quantized negative log p-value (higher is less random), or null if the token matches no encoding."""
    unpadded = rtrim(token, lit("="))

    def compute_level(encoding: Column) -> Column:
        raw_level = (
            -randomness.log_p_value(unpadded, encoding["classes"]) * LEVELS_PER_NAT
        )
        return when(encoding.isNotNull(), least(raw_level, lit(MAX_LEVEL)).cast("int"))

    return let(randomness.infer_encoding(unpadded), compute_level)
