"""Detection and masking of personal names in the names of monitored premises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from watchdesk.functions.text import SPACE, build_alternation, contains_pattern, strip

# Labels that replace a masked name: resident, sole trader and any other individual.
RESIDENT_LABEL = "Частное лицо"
SOLE_TRADER_LABEL = "ИП"
PERSON_LABEL = "Физическое лицо"
MASK_LABELS = (RESIDENT_LABEL, SOLE_TRADER_LABEL, PERSON_LABEL)

# Residential object categories: one for flats, one for private houses and garages.
RESIDENTIAL_CATEGORIES = ("квартира", "мхиг")

# Word stems that indicate a business, one line each for legal forms, trades, premises and institutions.
BUSINESS_STEMS = (
    "ао",
    "ип",
    "ооо",
    "пао",
    "авто",
    "аптек",
    "гостин",
    "кафе",
    "маг",
    "магазин",
    "ресто",
    "сервис",
    "строй",
    "торг",
    "помещен",
    "склад",
    "больн",
    "гос",
    "мбоу",
    "управл",
    "школ",
)

# A Russian surname followed by two initials, as in "Петров А.Б.".
SURNAME_WITH_INITIALS = rf"[А-ЯЁ][а-яё-]+{SPACE}+[А-ЯЁ]\.{SPACE}*[А-ЯЁ]\."


def is_residential(category: Column) -> Column:
    """Return whether a category name is residential, ignoring case and surrounding whitespace."""
    return contains_pattern(
        category,
        rf"(?iu)\A{SPACE}*{build_alternation(RESIDENTIAL_CATEGORIES)}{SPACE}*\z",
    )


def has_person(name: Column) -> Column:
    """Return whether a name contains a surname with initials."""
    return contains_pattern(name, SURNAME_WITH_INITIALS)


def has_business(name: Column) -> Column:
    """Return whether a name contains a business stem, using a case-insensitive substring match."""
    return contains_pattern(name, f"(?iu){build_alternation(BUSINESS_STEMS)}")


def mask_name(name: Column, category: Column) -> Column:
    """Replace the names of residences, sole traders and individuals with a label; keep organisation names.

    A name containing both a personal name and a business stem is treated as a sole trader. Blank names become null.
    """
    is_person = has_person(name)
    is_sole_trader = contains_pattern(name, f"(?iu){SOLE_TRADER_LABEL}") | (
        is_person & has_business(name)
    )
    label = (
        when(is_residential(category), RESIDENT_LABEL)
        .when(is_sole_trader, SOLE_TRADER_LABEL)
        .when(is_person, PERSON_LABEL)
    )
    return when(name.rlike(f"[^{SPACE}]"), coalesce(label, strip(name)))
