"""Resample sources to target shares of the word count using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that meet each source's target, entropy balancing picks those closest to a
uniform rate of 1. The rates are ``min(max_copies, exp(tilt * size))``, with one ``tilt`` per source that minimises
the convex dual. Rates change most for long documents, so a target is met by resampling few documents.

The sampling plan has one row per source, and a document's copy count depends only on its own row and its source's.
No text is shuffled as long as the plan can be broadcast, and nothing that scales with the corpus is collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    shiftrightunsigned,
    signum,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from watchdesk.llm.columns import empty_if_null, words
from watchdesk.operators.joins import join_dimension
from watchdesk.operators.sequences import with_preceding_sum
from watchdesk.runtime import ScratchSpace, materialize, with_computed_once

# The rounding step compensates for the residual error of Newton's method.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 60

# Rates are rounded by log2 size band and priority bucket (ticket), so a source has at most 32,768 cells.
SIZE_BANDS, TICKETS = 32, 1024


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted in code point order with nulls last."""
    sources = docs.select("source").distinct()
    with_sort_keys = materialize(
        sources.withColumns(
            {"last": isnull("source"), "name": empty_if_null("source")}
        ),
        "sources",
    )
    ranked = with_preceding_sum(with_sort_keys, [], ["last", "name"], lit(1), "rank")
    return ranked.select(
        "source",
        lit(list(weight_cycle))[(col("rank") % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def count_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``rate`` and integer ``copies``.

    ``budget`` times the corpus word count is allocated to the sources by ``weight``. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed. A null source is treated like any other,
    and a source without a weight has a target of 0. A text without words has a rate of 1. Copy counts are
    deterministic, and identical rows get the same count.
    """
    doc_sizes = materialize(_with_word_counts(docs).drop("row"), "sizes")
    with_copies = _with_copy_counts(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weights, budget, max_copies, seed),
        max_copies,
        seed,
    )
    return with_copies.select(
        "doc_id", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its copy count from ``count_copies``, preserving all columns."""
    with ScratchSpace(docs.sparkSession) as scratch:
        plan = _build_sampling_plan(
            scratch.keep(_with_word_counts(docs).drop("row"), "sizes"),
            weights,
            budget,
            max_copies,
            seed,
        )
    with_copies = _with_copy_counts(_with_word_counts(docs), plan, max_copies, seed)
    return with_copies.select(
        "row", explode(array_repeat(lit(0), col("copies")))
    ).select("row.*")


def _source_key() -> Column:
    """Build a null-safe join key from the source."""
    return empty_if_null(concat(lit("="), "source")).alias("key")


def _with_word_counts(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select("doc_id", "text", _source_key(), struct("*").alias("row"))
    return with_computed_once(
        keyed_docs, size(words(col("text"))).cast("bigint").alias("size")
    ).drop("text")


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int, seed: int
) -> DataFrame:
    with ScratchSpace(doc_sizes.sparkSession) as scratch:
        histogram = scratch.keep(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words")),
            "size_histogram",
        )
        tilts = _solve_tilts(
            histogram,
            _allocate_targets(histogram, weights, budget, max_copies, scratch),
            max_copies,
            scratch,
        )
        cells = (
            _with_sampling_priorities(
                join_dimension(doc_sizes, tilts, "key", "inner"), max_copies, seed
            )
            .groupBy("key", "target", "band", "ticket")
            .agg(
                F.sum("size").alias("words"),
                F.sum(col("size") * floor("rate")).alias("sure_words"),
            )
        )
        quotas = cells.groupBy("key").applyInArrow(
            _compute_band_quotas, "key string, tickets_served array<int>"
        )
        return materialize(tilts.join(quotas, "key"), "mix_plan")


def _allocate_targets(
    histogram: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    source_stats = histogram.groupBy("key").agg(
        F.sum("words").alias("source_size"),
        greatest(F.max("size"), lit(1)).alias("longest"),
        try_divide(F.sum("words"), F.sum(try_divide("words", "size"))).alias(
            "mean_size"
        ),
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = scratch.keep(
        source_stats.join(source_weights, "key", "left").fillna(
            {"weight": 0.0, "mean_size": 1.0}
        ),
        "source_sizes",
    )

    max_words = max_copies * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_below_cap = max_words > words_per_weight * weight
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_below_cap, 0).otherwise(max_words)
        )
        next_words_per_weight = sources.select(
            try_divide(remaining_words, F.sum(when(is_below_cap, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words.cast("double"), words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int, scratch: ScratchSpace
) -> DataFrame:
    """Solve the dual for all sources at once using Newton's method, with one histogram aggregation per iteration.

    The gradient is the expected word count minus the target, and the Hessian is diagonal. The tilt is bracketed by
    the values at which the longest document and a one-word document would have the source's mean rate. A step that
    would leave the bracket, which can happen when rates reach ``max_copies``, falls back to geometric bisection.
    """
    tilt = col("tilt")
    target = col("target")
    expected = col("expected")
    log_ratio = log(greatest(try_divide(target, "source_size"), lit(1e-300)))
    is_capped = target >= max_copies * col("source_size")
    state = sources.select(
        "key",
        "source_size",
        "target",
        when(is_capped, math.log(max_copies + 1))
        .otherwise(log_ratio / col("mean_size"))
        .alias("tilt"),
        least(log_ratio, log_ratio / col("longest")).alias("low"),
        greatest(log_ratio, log_ratio / col("longest")).alias("high"),
    )

    # Decimal sums are order-independent, so reruns give bit-identical results.
    sampled_words = col("words") * _sampling_rate(max_copies)
    terms = {
        "expected": sampled_words,
        "hessian": when(
            _sampling_rate(max_copies) < max_copies, sampled_words * col("size")
        ),
    }
    agg_exprs = [
        F.sum(term.cast("decimal(38, 9)")).cast("double").alias(name)
        for name, term in terms.items()
    ]

    has_converged = F.abs(expected - target) <= TOLERANCE * target + 0.01
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(expected - target, "hessian")
    midpoint = signum(low) * sqrt(low * high)
    next_tilt = (
        when(has_converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise(midpoint)
    )
    for _ in range(MAX_NEWTON_STEPS):
        evaluated = scratch.keep(
            join_dimension(histogram, state, "key", "inner")
            .groupBy(*state.columns)
            .agg(*agg_exprs),
            "tilts",
        )
        if evaluated.filter(~has_converged).isEmpty():
            break
        state = evaluated.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(*state.columns)
    return evaluated.select("key", "source_size", "target", "tilt")


def _sampling_rate(max_copies: int) -> Column:
    return least(lit(float(max_copies)), exp(col("tilt") * col("size")))


def _with_sampling_priorities(
    docs_with_tilts: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Prioritize documents for one extra copy beyond ``floor(rate)`` using Pareto sampling (Rosén, 1997).

    A document's ``ticket`` is in the lower half of the range with probability equal to its rate's fractional part.
    """
    with_rates = docs_with_tilts.withColumn("rate", _sampling_rate(max_copies))
    fraction = col("rate") % 1
    uniform_draw = (
        shiftrightunsigned(xxhash64("doc_id", "size", lit(seed)), 12) + 0.5
    ) / 2**52
    reject_weight = uniform_draw * (1 - fraction)
    accept_weight = (1 - uniform_draw) * fraction
    return with_rates.withColumns(
        {
            "band": log2(col("size") + 1.5).cast("int"),
            "ticket": (reject_weight / (reject_weight + accept_weight) * TICKETS).cast(
                "int"
            ),
        }
    )


def _compute_band_quotas(cells: pa.Table) -> pa.Table:
    """Compute one source's ``ticket`` cutoff per size band. Shorter documents offset the rounding error of longer ones."""
    cell_words = np.zeros((SIZE_BANDS, TICKETS + 2))
    cell_words[cells["band"].to_numpy(), cells["ticket"].to_numpy() + 1] = cells[
        "words"
    ].to_numpy()
    # Integer rates have ticket == TICKETS, which is never selected for an extra copy.
    cumulative_words = np.cumsum(cell_words[:, :-1], axis=1)
    remaining_words = cells["target"][0].as_py() - cells["sure_words"].to_numpy().sum()

    center_out_order = np.argsort(
        np.abs(np.arange(TICKETS + 1) - TICKETS // 2), kind="stable"
    )
    quotas = [0] * SIZE_BANDS
    for band in reversed(range(SIZE_BANDS)):
        errors = np.abs(cumulative_words[: band + 1].sum(axis=0) - remaining_words)
        quotas[band] = int(center_out_order[errors[center_out_order].argmin()])
        remaining_words -= cumulative_words[band, quotas[band]]
    return pa.table(
        {
            "key": cells["key"][:1],
            "tickets_served": pa.array([quotas], pa.list_(pa.int32())),
        }
    )


def _with_copy_counts(
    doc_sizes: DataFrame, plan: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    prioritized = _with_sampling_priorities(
        join_dimension(doc_sizes, plan, "key"), max_copies, seed
    )
    has_extra_copy = col("ticket") < col("tickets_served")[col("band")]
    return prioritized.withColumn(
        "copies", floor("rate").cast("int") + has_extra_copy.cast("int")
    )
