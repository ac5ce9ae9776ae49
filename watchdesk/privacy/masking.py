"""Standard PII masking for cards with ``naimobj``, ``adrobj`` and ``kateg_name`` columns.

These masks do not remove all PII; ``audits`` detects what remains, and ``strict`` masks it.
Each stage has its own column so that Spark evaluates its regular expressions once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchdesk.functions import addresses, names

MaskingFunction = Callable[[DataFrame], DataFrame]


def with_name_flags(cards: DataFrame) -> DataFrame:
    """Add ``has_person`` and ``has_business``."""
    name = col("naimobj")
    return cards.withColumns(
        {"has_person": names.has_person(name), "has_business": names.has_business(name)}
    )


def with_masked_name(cards: DataFrame) -> DataFrame:
    """Add ``object_name``: a generic label for individuals, or the original name for organisations."""
    return cards.withColumn(
        "object_name", names.mask_name(col("naimobj"), col("kateg_name"))
    )


def with_normalized_address(cards: DataFrame) -> DataFrame:
    """Add ``normalized_address``."""
    return cards.withColumn(
        "normalized_address", addresses.normalize_address(col("adrobj"))
    )


def with_address_parts(cards: DataFrame) -> DataFrame:
    """Add ``settlement`` and ``street``."""
    parts = col("_halves")
    return (
        with_normalized_address(cards)
        .withColumn("_halves", addresses.split_address(col("normalized_address")))
        .withColumns(
            {
                "settlement": addresses.settlement(parts),
                "street": addresses.street(parts),
            }
        )
        .drop("normalized_address", "_halves")
    )


def with_masked_address(cards: DataFrame) -> DataFrame:
    """Add ``address``: only the settlement for residential premises, otherwise the settlement and street."""
    address = addresses.generalize_address(
        col("settlement"), col("street"), names.is_residential(col("kateg_name"))
    )
    return (
        with_address_parts(cards)
        .withColumn("address", address)
        .drop("settlement", "street")
    )


def with_standard_masks(cards: DataFrame) -> DataFrame:
    """Add the masked ``object_name`` and ``address``."""
    return with_masked_address(with_masked_name(cards))
