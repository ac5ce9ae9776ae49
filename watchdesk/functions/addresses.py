"""Cleaning, parsing and generalization of manually entered Russian addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    trim,
    when,
)

from watchdesk.functions.text import (
    build_alternation,
    null_if_empty,
    normalize_whitespace,
)

# Settlement type abbreviations, in match order.
SETTLEMENT_PREFIXES = ("с", "пос", "г", "д", "ст", "х")

# Abbreviations that start the part after the settlement: street types and "apartment".
STREET_MARKERS = ("ул", "пер", "пр", "бул", "ш", "пл", "наб", "кв")

# Placeholder for a masked street.
MASK_PLACEHOLDER = "***"

MIN_PUBLISHED_STREET_LENGTH = 4

# Matches a house number, remark or quoted name after a letter of the street name, through the end of the string.
_AFTER_STREET_NAME = r"""(?s)(?<=[А-Яа-яЁё]) ?[\p{Nd}()"'«»/\\].*"""


def clean_address(address: Column) -> Column:
    """Replace Latin ``c.`` with Cyrillic ``с.`` and normalize whitespace, with one space after punctuation."""
    cyrillic = replace(replace(address, lit("c."), lit("с.")), lit("C."), lit("С."))
    return regexp_replace(normalize_whitespace(cyrillic), " ?([.,:;]) ?", "$1 ")


def normalize_address(address: Column) -> Column:
    """Apply ``clean_address`` and ensure a dot and a space follow the settlement prefix.

    The prefix is matched without a word boundary, so ``село`` becomes ``с. ело``; stored addresses are grouped
    by this form. Strict masking leaves whole words intact.
    """
    return trim(
        regexp_replace(
            clean_address(address),
            rf"(?iu)\A({build_alternation(SETTLEMENT_PREFIXES)})\.? ?",
            "$1. ",
        )
    )


def split_address(address: Column) -> Column:
    """Split a normalized address in two at the first comma or street marker; return null if it is empty."""
    return split(
        null_if_empty(address), rf",| (?={build_alternation(STREET_MARKERS)}\.)", 2
    )


def settlement(address_parts: Column) -> Column:
    """Extract the settlement, which is empty if the address starts with a comma."""
    return trim(get(address_parts, 0))


def street(address_parts: Column) -> Column:
    """Extract the street without its house number, or null. A number after a dot, as in ``д. 5``, is kept."""
    segment = substring_index(trim(get(address_parts, 1)), ",", 1)
    return null_if_empty(
        rtrim(regexp_replace(segment, _AFTER_STREET_NAME, ""), lit(". "))
    )


def generalize_address(
    settlement_name: Column, street_name: Column, mask_street: Column
) -> Column:
    """Format ``<settlement>, <street>``, using the placeholder if the street is masked, missing or too short."""
    is_publishable = ~mask_street & (length(street_name) >= MIN_PUBLISHED_STREET_LENGTH)
    return concat(
        settlement_name,
        lit(", "),
        when(is_publishable, street_name).otherwise(MASK_PLACEHOLDER),
    )
