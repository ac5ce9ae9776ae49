"""Rule-based PII detection, plus candidate generation and feature extraction for the PII classifier."""

from __future__ import annotations

import ipaddress
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import regex

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "iban", "ssn")

# Strict patterns for rule-based detection. Emails are matched outwards from the @, and numbers only from their first
# digit. This finds the same matches as trying every start position but takes linear time on long runs.
_DOMAIN = regex.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser patterns for candidate generation.
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOOSE_DOMAIN = regex.compile(rf"(?i){_AT}[\w-]++(?:{_DOT}[\w-]++)++")
_LOOSE_LOCAL_PART_REVERSE = regex.compile(rf"(?ir)(?:[\w%+-]+{_DOT}){{0,3}}[\w%+-]+")
_IP_V6 = regex.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_IBAN = regex.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_DIGITS = regex.compile(r"[0-9]+")
_DIGIT_GROUP = regex.compile(r"[+(]?([0-9]+)")
_SEPARATORS = {"", " ", "-", ".", "/", ")", ") ", ")-", " - "}
_DATE = regex.compile(
    r"\b(?:(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d)\b"
)
_LETTERS = regex.compile(r"\p{L}+|[$€£#%]")
_NO_LETTERS = regex.compile(r"\P{L}*")
MAX_GROUPS = 7
CONTEXT_CHARACTERS = 32

# Keywords that indicate each PII kind, in English, German, French and Spanish, and keywords for non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "client", "login", "server", "address"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "cell",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "other": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "ticket",
        "sku",
        "id",
        "ref",
        "timestamp",
        "part",
        "#",
    ),
    "version": ("version", "release", "build", "firmware", "section", "v"),
    "amount": (
        "total",
        "price",
        "usd",
        "eur",
        "km",
        "bytes",
        "people",
        "$",
        "€",
        "£",
        "%",
    ),
}
_CONTEXT_KEYWORD_SETS = {
    topic: frozenset(keywords) for topic, keywords in CONTEXT_KEYWORDS.items()
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping pattern matches that pass validation."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE.match(text, last_end, domain.start()):
            last_end = domain.end()
            yield Span("email", local_part.start(), last_end)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(kind, match[0])
        )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that loosely matches a PII kind. Spans may overlap, and most are false positives."""
    for domain in _LOOSE_DOMAIN.finditer(text):
        if local_part := _LOOSE_LOCAL_PART_REVERSE.match(text, 0, domain.start()):
            yield Span("email", local_part.start(), domain.end())
    yield from (Span("ip", *match.span()) for match in _IP_V6.finditer(text))
    yield from (Span("iban", *match.span()) for match in _IBAN.finditer(text))
    yield from _find_number_spans(text)


def featurize_candidates(text: str) -> Iterator[tuple[Span, bytes]]:
    """Yield each candidate with its format, left-context and right-context features, one byte per feature.

    Context features are cached because many overlapping candidates in a numeric table share a start or an end.
    """
    get_left_features, get_right_features = map(
        lru_cache(len(KINDS) * MAX_GROUPS),
        (_left_context_features, _right_context_features),
    )
    for span in find_candidate_spans(text):
        kind, start, end = span
        before = text[max(0, start - CONTEXT_CHARACTERS) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        yield span, _format_features(kind, text[start:end]) + get_left_features(
            kind, before
        ) + get_right_features(after)


def is_valid(kind: str, value: str) -> bool:
    """Return whether the value passes validation for its kind, such as a checksum or range check."""
    digits = "".join(_DIGITS.findall(value))
    match kind:
        case "ip" if ":" in value:
            return _is_ip_v6(value)
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        case "card":
            return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ssn":
            return (
                "000" < digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
    return value[-2:].isalpha()


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def iban_remainder(compact_iban: str) -> int:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in compact_iban[4:] + compact_iban[:4]
            )
        )
        % 97
    )


def _format_features(kind: str, value: str) -> bytes:
    groups = _DIGITS.findall(value)
    group_lengths = [len(group) for group in groups] or [0]
    digits = "".join(groups)
    features = [
        *map(kind.__eq__, KINDS),
        is_valid(kind, value),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 0),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *map(value.count, " -./:+@"),
        sum(map(value.__contains__, " -./")),
        sum(map(value.count, "([{")),
        value.count("(") != value.count(")"),
        "dot" in value.lower(),
        bool(_DATE.search(value)),
    ]
    return bytes(
        features if len(value) <= 255 else (min(feature, 255) for feature in features)
    )


def _left_context_features(kind: str, before: str) -> bytes:
    preceding_words = _LETTERS.findall(before.lower())[-3:]
    keyword_flags = (
        not _CONTEXT_KEYWORD_SETS[topic].isdisjoint(preceding_words)
        for topic in (kind, "other", "version", "amount")
    )
    return _neighbour_features(before[::-1]) + bytes(keyword_flags)


def _right_context_features(after: str) -> bytes:
    is_unit = not _CONTEXT_KEYWORD_SETS["amount"].isdisjoint(
        _LETTERS.findall(after.lower())[:1]
    )
    return _neighbour_features(after) + bytes([is_unit])


def _neighbour_features(context: str) -> bytes:
    """Encode the classes of the two nearest characters and the count of numbers before the nearest word.

    ``context`` is ordered outwards from the span. A high count suggests a numeric table.
    """
    number_count = len(_DIGITS.findall(_NO_LETTERS.match(context)[0]))
    return bytes(
        [_character_class(context[:1]), _character_class(context[1:2]), number_count]
    )


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield candidates for every run of adjacent digit groups whose digit count fits a PII kind."""
    recent_groups: deque[regex.Match] = deque(maxlen=MAX_GROUPS)
    for last_group in _DIGIT_GROUP.finditer(text):
        if (
            recent_groups
            and text[recent_groups[0].end() : last_group.start()] not in _SEPARATORS
        ):
            recent_groups.clear()
        recent_groups.appendleft(last_group)
        group_lengths: tuple[int, ...] = ()
        for first_group in recent_groups:
            group_lengths = (len(first_group[1]), *group_lengths)
            digits_start, end = first_group.start(1), last_group.end()
            if 13 <= sum(group_lengths) <= 19:
                yield Span("card", digits_start, end)
            if 7 <= sum(group_lengths) <= 15:
                yield from (
                    Span("phone", start, end)
                    for start in sorted({first_group.start(), digits_start})
                )
            if group_lengths in ((3, 2, 4), (9,)):
                yield Span("ssn", digits_start, end)
            if len(group_lengths) == 4 and _IP.fullmatch(text, digits_start, end):
                yield Span("ip", digits_start, end)


def _is_ip_v6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _character_class(character: str) -> int:
    """Encode how strongly an adjacent character suggests a longer token, from 0 (text boundary) to 6 (digit)."""
    if character.isalnum():
        return 5 + character.isdigit()
    if not character.strip():
        return int(character == " ")
    return 4 if character in "+(" else 3 if character in "-./_" else 2
