"""Weighted MinHash signatures via consistent weighted sampling (Ioffe, 2010), using built-in Spark functions.

Each text is treated as a bag of words weighted by term frequency. Two signatures match at a given position with
probability equal to the weighted Jaccard similarity: the sum of the minimum counts over the sum of the maximum counts.

For each position, ``r`` and ``c`` are drawn from Gamma(2, 1) and ``b`` from Uniform(0, 1), deterministically per
word. With ``t = floor(ln(weight) / r + b)``, the word's weighted hash is ``c / exp(r * (t - b + 1))``. The minimum
hash identifies the sampled word and its ``t``. Given four uniform variates, ``r = -ln(u * v)``, ``b = -ln(v) / r`` and
``c = -ln(x * y)``, so the hash simplifies to ``c * u * (u * v) ** t``, with ``t = 0`` whenever ``weight * u < 1``.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    get,
    lit,
    lower,
    lpad,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from watchdesk.llm.columns import let, empty_if_null, total, words
from watchdesk.runtime import with_computed_once

# Pruning threshold. The minimum hash is exponentially distributed with the word count as its rate, so it exceeds
# 25 / word count about once in 10**11 draws. A word's hash is skipped when two lower bounds that need no logarithms
# already put it above that cutoff: c >= 1 - x * y, and (u * v) ** t >= v / weight.
HOPELESS_BID = 25.0

_WEIGHTED_HASH_SQL = """
    CASE
        WHEN weight * {u} < 1 THEN if((1 - {xy}) * {u} < hopeless, -ln({xy}) * {u}, NULL)
        WHEN (1 - {xy}) * {u} * {v} < hopeless * weight
        THEN -ln({xy}) * {u} * pow({u} * {v}, floor(ln({v} / weight) / ln({u} * {v})))
    END
"""


def with_signatures(docs: DataFrame, samples: int = 64, seed: int = 0) -> DataFrame:
    """Replace ``text`` with ``signature``, an array of 16-bit samples, overwriting any existing column of that name.

    Other columns are preserved. Signatures ignore word order, and all texts without words share one signature.
    Words are aggregated map-side, so only one small row per text is shuffled.
    """
    passthrough_df = docs.drop("text", "signature")
    # The aggregation collapses duplicate rows within a partition, so they are counted and restored afterwards.
    keyed_df = docs.select(
        struct(*(docs[f"`{name}`"] for name in passthrough_df.columns)).alias("row"),
        struct(spark_partition_id(), xxhash64(empty_if_null("text"))).alias("origin"),
        "text",
    )
    word_counts_df = with_computed_once(
        keyed_df, _word_counts(col("text")).alias("bag")
    ).drop("text")
    with_cutoff_df = with_computed_once(
        word_counts_df,
        try_divide(lit(HOPELESS_BID), total(col("bag.weight"))).alias("hopeless"),
    )
    terms_df = with_cutoff_df.select(
        "row", "origin", "hopeless", posexplode_outer("bag")
    ).select("*", "col.*")

    rng = random.Random(seed)
    min_hashes = [
        F.min(_weighted_hash(rng.getrandbits(63), rng.getrandbits(63)))
        for _ in range(samples)
    ]
    signature = array(
        *(shiftright(F.hash(min_hash), 16).cast("smallint") for min_hash in min_hashes)
    )
    num_copies = count_if(coalesce("pos", lit(0)) == 0).cast("int")
    signatures_df = terms_df.groupBy("row", "origin").agg(
        array_repeat(signature, num_copies).alias("signatures")
    )
    return signatures_df.select("row.*", explode_outer("signatures").alias("signature"))


def likeness(signature: Column, other: Column) -> Column:
    """Estimate the weighted Jaccard similarity as the fraction of positions at which two signatures match."""
    return total(
        zip_with(signature, other, lambda left, right: (left == right).cast("int"))
    ) / size(signature)


def as_hex(signature: Column) -> Column:
    hex_samples = transform(
        signature, lambda sample: lpad(F.hex(sample.bitwiseAND(0xFFFF)), 4, "0")
    )
    return lower(array_join(hex_samples, ""))


def _word_counts(text: Column) -> Column:
    """Return each distinct word's hash (``term``) and count (``weight``) by run-length encoding the sorted hashes."""

    def run_length_encode(hashes: Column) -> Column:
        run_ends = array_compact(
            transform(hashes, lambda x, i: when(~x.eqNullSafe(get(hashes, i + 1)), i))
        )

        def encode_runs(end_indices: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                weight = end - coalesce(get(end_indices, run_index - 1), lit(-1))
                return struct(
                    hashes[end].alias("term"), weight.cast("double").alias("weight")
                )

            return transform(end_indices, encode_run)

        return let(run_ends, encode_runs)

    return let(
        sort_array(transform(words(text), lambda word: xxhash64(word))),
        run_length_encode,
    )


def _weighted_hash(first_salt: int, second_salt: int) -> Column:
    u, v, x, y = (
        f"(({uint32_expr} + 0.5D) * {2.0**-32}D)"
        for salt in (first_salt, second_salt)
        for uint32_expr in (
            f"shiftrightunsigned(xxhash64(term ^ {salt}L), 32)",
            f"(xxhash64(term ^ {salt}L) & {2**32 - 1}L)",
        )
    )
    return expr(_WEIGHTED_HASH_SQL.format(u=u, v=v, xy=f"({x} * {y})")).cast("float")
