"""Stricter masking for data shared outside the company. Ambiguous values are masked by default.

A name is retained only if the standard masks retain it, it matches an organisation pattern, and no part of it
could be a personal name, regardless of case, quoting or Latin homoglyphs. An address is generalized to one
word for the settlement and, for non-residential premises, one for the street. A card with an unknown category
is treated as residential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

from watchdesk.functions import addresses, names
from watchdesk.functions.text import (
    build_alternation,
    contains_pattern,
    null_if_empty,
    normalize_whitespace,
)

# Suffixes of Russian patronymics and of the most common surname forms.
PATRONYMIC_ENDINGS = "ович евич ьич овна евна ична".split()
SURNAME_ENDINGS = "ов ова ев ева ёв ёва ин ина ын ына ский ская цкий цкая енко ук юк ян дзе швили".split()

# Premises and company types. These are never treated as personal names, regardless of suffix.
PREMISES_WORDS = (
    "автомойка ао аптека банк больница гараж госархив гостиница зао касса кафе клуб котельная лицей маг магазин "
    "мастерская мбоу муниципальный оао объединение ооо опытно офис пао парикмахерская помещение производственное "
    "ресторан склад типография управление школа"
).split()

# Suffixes that identify a compound word as a company name.
COMPANY_ENDINGS = "банк маркет монтаж пром сервис снаб строй торг транс".split()

# Latin homoglyphs and the Cyrillic letters they map to.
LATIN_LOOK_ALIKES = "ABCEHKMOPTXYaceopxy"
CYRILLIC_ORIGINALS = "АВСЕНКМОРТХУасеорху"

# Unabbreviated settlement and street types, and designators that precede a building or unit number.
SETTLEMENT_WORDS = "город деревня поселок посёлок село станица хутор".split()
STREET_WORDS = "бульвар набережная переулок площадь проезд проспект улица шоссе".split()
NUMBER_WORDS = "д дом кв квартира корп корпус оф офис стр этаж".split()

_START, _END = r"(?<!\p{L})", r"(?!\p{L})"
_QUOTED = r"«[^»]*»|\"[^\"]*\""
_INITIALS = rf"{_START}\p{{L}}\. ?\p{{L}}{_END}|{_START}\p{{Lu}}\.|{_START}\p{{Lu}} \p{{Lu}}{_END}"
_PATRONYMIC = rf"(?iu)\p{{L}}{build_alternation(PATRONYMIC_ENDINGS)}{_END}"
_SURNAME = rf"(?iu)\p{{L}}{{2}}{build_alternation(SURNAME_ENDINGS)}{_END}"
_TWO_WORDS = r"\p{L}{2} \p{L}{2}"
_ORGANISATION = rf"(?iu){_START}(?:{build_alternation(PREMISES_WORDS)}|[\p{{L}}-]+{build_alternation(COMPANY_ENDINGS)}){_END}"

_SETTLEMENT_KIND = build_alternation(
    (*SETTLEMENT_WORDS, "пос", "ст", "г", "д", "п", "с", "х")
)
_STREET_KIND = build_alternation((*STREET_WORDS, *addresses.STREET_MARKERS))
_PLACE_NAME = rf"(?!{build_alternation(NUMBER_WORDS)}{_END})\p{{L}}[\p{{L}}-]++"


def with_strict_masks(cards: DataFrame) -> DataFrame:
    """Add masked ``object_name`` and ``address`` columns derived from ``naimobj``, ``adrobj`` and ``kateg_name``."""
    category = col("kateg_name")
    prepared = cards.withColumns(
        {
            "_home": names.is_residential(category)
            | ~contains_pattern(category, r"\p{L}"),
            "_name": translate(
                normalize_whitespace(col("naimobj")),
                LATIN_LOOK_ALIKES,
                CYRILLIC_ORIGINALS,
            ),
            "_standard": names.mask_name(col("naimobj"), category),
            "_halves": _split_address(col("adrobj")),
        }
    )
    name = col("_name")
    standard_masked_name = col("_standard")
    address_parts = col("_halves")
    # Unlike the standard rule, match a stem only at the start of a word.
    has_business_stem = contains_pattern(
        name, f"(?iu){_START}{build_alternation(names.BUSINESS_STEMS)}"
    )
    object_name = (
        when(standard_masked_name.isNull(), None)
        .when(col("_home"), names.RESIDENT_LABEL)
        .when(
            standard_masked_name.isin(*names.MASK_LABELS)
            | (
                contains_pattern(name, _ORGANISATION)
                & ~_may_contain_personal_name(name)
            ),
            standard_masked_name,
        )
        .when(has_business_stem, names.SOLE_TRADER_LABEL)
        .otherwise(names.PERSON_LABEL)
    )
    address = addresses.generalize_address(
        _extract_settlement(address_parts, col("_home")),
        _extract_street(address_parts),
        col("_home"),
    )
    return prepared.select(
        *cards.columns, object_name.alias("object_name"), address.alias("address")
    )


def _may_contain_personal_name(name: Column) -> Column:
    """Check for initials, a patronymic, two consecutive non-organisation words or an unquoted surname."""
    without_org_terms = regexp_replace(name, _ORGANISATION, "|")
    has_name_pattern = (
        contains_pattern(name, _INITIALS)
        | contains_pattern(name, _PATRONYMIC)
        | contains_pattern(without_org_terms, _TWO_WORDS)
    )
    return has_name_pattern | contains_pattern(
        regexp_replace(without_org_terms, _QUOTED, "|"), _SURNAME
    )


def _split_address(address: Column) -> Column:
    """Split an address at the first comma or street type (case-insensitive), even at the very start."""
    padded = concat(lit(" "), null_if_empty(addresses.clean_address(address)))
    return split(padded, f"(?iu),| (?={_STREET_KIND}{_END})", 2)


def _extract_settlement(address_parts: Column, is_residential: Column) -> Column:
    """Extract the first part's leading ``<type> <name>``. A bare word could be a street, so mask it if residential."""
    first_part = trim(get(address_parts, 0))
    typed_name = null_if_empty(
        regexp_extract(first_part, rf"(?iu)\A{_SETTLEMENT_KIND}\.? {_PLACE_NAME}", 0)
    )
    bare_name = when(
        ~is_residential & first_part.rlike(rf"(?iu)\A{_PLACE_NAME}\z"), first_part
    )
    return when(
        first_part.isNotNull(),
        coalesce(typed_name, bare_name, lit(addresses.MASK_PLACEHOLDER)),
    )


def _extract_street(address_parts: Column) -> Column:
    """Extract the second part's leading ``<type> <name>``, if present."""
    return regexp_extract(
        trim(get(address_parts, 1)), rf"(?iu)\A(?!кв){_STREET_KIND}\.? {_PLACE_NAME}", 0
    )
