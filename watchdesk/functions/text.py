"""Whitespace and regex helpers that behave the same for Cyrillic and Latin text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace, trim

# Unicode whitespace, including the no-break space, plus the four ASCII separator control characters.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def build_alternation(words: Iterable[str]) -> str:
    """Build a regex alternation that tries the words in order. Words are not escaped, so must contain only letters."""
    return f"(?:{'|'.join(words)})"


def contains_pattern(text: Column, pattern: str) -> Column:
    """Return whether the pattern occurs anywhere in the text; null text returns false rather than null."""
    return coalesce(text.rlike(pattern), lit(False))
