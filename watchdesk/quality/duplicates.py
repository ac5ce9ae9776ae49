"""Fuzzy duplicate detection for object cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from watchdesk.functions import addresses
from watchdesk.functions.text import strip
from watchdesk.operators.joins import join_dimension
from watchdesk.operators.similarity import find_similar_pairs
from watchdesk.runtime import ScratchSpace, materialize, repartition_for_fanout
from watchdesk.sources.schemas import Source

CARDS_PER_TILE = 500


def duplicate_cards(source: Source) -> DataFrame:
    """Find card pairs with the same numbered address and names within edit distance 2, ignoring case.

    Only candidate pairs of distinct names are compared, and the matches are then expanded to card pairs.
    No names or addresses are left in scratch space.
    """
    cards = source.table("defobj").filter(col("adrobj").rlike("[0-9]"))
    normalized_cards = cards.select(
        struct("grp", "mdm").alias("card"),
        lower(addresses.normalize_address(col("adrobj"))).alias("address"),
        lower(strip(col("naimobj"))).alias("name"),
    )
    with ScratchSpace(source.spark) as scratch:
        named_cards = scratch.keep(
            normalized_cards.filter(col("name") != ""), "spelled_cards"
        )
        return materialize(_find_similar_cards(named_cards), "duplicate_cards")


def _find_similar_cards(cards: DataFrame) -> DataFrame:
    name_counts = cards.groupBy("address", "name").agg(count("*").alias("copies"))
    fuzzy_matches = find_similar_pairs(name_counts, "address", "name")
    exact_matches = name_counts.filter(col("copies") > 1).select(
        "address",
        col("name").alias("text_a"),
        col("name").alias("text_b"),
        lit(0).alias("distance"),
    )
    pairs = _expand_to_card_pairs(
        fuzzy_matches.unionByName(exact_matches), cards, name_counts
    )

    first_card = least("card_a", "card_b")
    second_card = greatest("card_a", "card_b")
    return pairs.filter((col("distance") > 0) | (col("card_a") < col("card_b"))).select(
        first_card.grp.alias("grp_a"),
        first_card.mdm.alias("mdm_a"),
        second_card.grp.alias("grp_b"),
        second_card.mdm.alias("mdm_b"),
        col("distance").alias("name_distance"),
    )


def _expand_to_card_pairs(
    name_pairs: DataFrame, cards: DataFrame, name_counts: DataFrame
) -> DataFrame:
    """Expand matched names to card pairs, salting the join to spread skewed names across tasks."""
    keys_a = ["address", "text_a"]
    keys_b = ["address", "text_b"]
    salt_counts = name_counts.select(
        "address", "name", ceil(col("copies") / CARDS_PER_TILE)
    ).toDF(*keys_a, "tiles")
    side_a = join_dimension(cards.toDF("card_a", *keys_a), salt_counts, keys_a, "inner")
    side_b = name_pairs.join(salt_counts, keys_a).join(
        cards.toDF("card_b", *keys_b), keys_b
    )

    salted_a = side_a.withColumn("tile", pmod(xxhash64("card_a"), col("tiles")))
    replicated_b = side_b.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    join_keys = [*keys_a, "tile"]
    return repartition_for_fanout(salted_a, *join_keys).join(
        repartition_for_fanout(replicated_b, *join_keys).hint("merge"), join_keys
    )
