"""Labelled training examples for the PII model, for users without their own data. All values are synthetic.

PII values in common formats and hard negatives (similar-looking numbers and codes) are embedded in random words,
with or without a context keyword. Other examples are lists of PII values, or rows of a numeric table in which
adjacent cells happen to match a PII format.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from watchdesk.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    Span,
    iban_remainder,
    luhn_sum,
)


class Example(NamedTuple):
    text: str
    spans: list[Span]


# Format placeholders: 9 = digit, N = digit from 2 to 9, H = hex digit, U = uppercase letter, B = integer up to 255,
# W = word, Y = year, M = month, D = day.
_CARD_FORMATS = (
    *(separator.join(["9999"] * 4) for separator in ("", " ", "-", ".")),
    "3999 999999 99999",
)
_PLAIN_NUMBER_FORMATS = (
    "N999999",
    "N9999999",
    "N99999999",
    "N999999999",
    "09999999999",
    "N99999999999",
    "1999999999999",
)

# Formats that can be classified without a context keyword.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W.99@W9.W.net",
        "W_W+W@W-W.de",
        "Wé@W.fr",
        "W @ W.com",
        "W[at]W.org",
        "W [at] W [dot] com",
        "W.W(at)W(dot)net",
        "W at W dot com",
        "W dot W at W dot org",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "2HHH:HHH:HHHH:HH:HHHH:HHHH:HHH:HHHH",
        "2HHH:HHH::HHHH:HHH",
        "fe80::HHHH:HH:HHHH",
    ),
    "card": ("9999999999999999", *_CARD_FORMATS),
    "phone": (
        "+1 (999) 999-9999",
        "+1-N99-999-9999",
        "+N9 99 9999 9999",
        "+N9 9 99 99 99 99",
        "+N9 999 999 999",
        "+N9999999999",
        "+N9 (0)99 9999999",
        "(N99) N99-9999",
        "(N99)N99-9999",
        "N99-N99-9999",
        "N99.N99.9999",
        "1-800-999-9999",
        "09 99 99 99 99",
        "0999/9999999",
        "099 9999 9999",
        "00N9 99 9999999",
    ),
    "iban": (
        "UU99 9999 9999 9999 9999 99",
        "UU" + "9" * 20,
        "UU99 UUUU 9999 9999 9999 99",
        "UU99 9999 9999 9999",
    ),
    "ssn": ("N99-99-9999", "199-99-9999", "099-99-9999"),
    "other": (
        *_PLAIN_NUMBER_FORMATS,
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D M:D:D",
        "M:D:D",
        "Y-Y",
        "Y Y Y Y",
        "978-9-999-99999-9",
        "978-9999999999",
        "99999-9999",
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "H" * 40,
        "H" * 32,
        "Hc9999999999999999eH",
        "9999999999999999aHHHH",
        "HHHHf9999999999999999",
        "UU-9999-999999",
        "UU99UUUU9999UUUU",
        "HH:HH:HH:HH:HH:HH",
        "B B B B B B B B",
        "99 999 9 99 9999 99 9",
        "9.999999999",
        "9.9999999999999999",
        "99.99 99.99 99.99",
        "10.9999/999999",
        "W/9999999999/W",
        "W at W.com",
        "W@9.99.9",
        "W @ 9.99",
        "H::H",
        "N99.N99.N99.N99",
    ),
    "version": ("9.99.9999.999", "9.9.9.9.9.9.9", "Y.M.D.9"),
    "amount": ("9 999 999", "99.999.999", "N9 999 999 999", "N999999.99"),
}

# Formats whose label depends on the preceding context keyword.
_AMBIGUOUS_FORMATS = {
    "card": ("N99999999999999", "4999999999999"),
    "phone": ("N999999999", "09999999999", "N99-9999", "N99 999 999", "N99 N99 9999"),
    "ssn": ("N99999999", "N99 99 9999"),
    "other": (*_CARD_FORMATS[:3], "N99-N99-9999", "N99-99-9999", "N99-9999"),
    "version": ("9.9.9.9", "9.99.9.B", "99.9.B.9"),
}

_PUNCTUATION_TEMPLATES = ("{}",) * 8 + (
    "{}.",
    "{},",
    "({})",
    '"{}"',
    "{}!!",
    "<{}>",
    "{};",
    "{}\n",
    "\n{}",
    "*{}*",
    "| {} |",
)
_TOPICS = (*KINDS, "card", "phone", "phone", *["other"] * 6, "version", "amount")
# Single cells, plus PII-like runs of cells that would occur too rarely at random for the model to learn from.
_TABLE_CELL_FORMATS = (
    "9",
    "99",
    "99",
    "N99",
    "999",
    "9999",
    "9999",
    "99999",
    "Y",
    "99.9",
    "999.999",
    "999 99 9999",
    "999 999 9999",
)
_SENTENCES_PER_LIST, _SENTENCES_PER_TABLE = 20, 12


def generate_synthetic_examples(
    num_sentences: int = 6000, seed: int = 0
) -> Iterator[Example]:
    """Yield ``num_sentences`` sentences, followed by a smaller number of lists and table rows."""
    rng = Random(seed)
    yield from (_generate_sentence(rng) for _ in range(num_sentences))
    yield from (
        _generate_list(rng) for _ in range(num_sentences // _SENTENCES_PER_LIST)
    )
    yield from (
        _generate_table_row(rng) for _ in range(num_sentences // _SENTENCES_PER_TABLE)
    )


def _generate_sentence(rng: Random) -> Example:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        topic = rng.choice(_TOPICS)
        needs_keyword = topic in _AMBIGUOUS_FORMATS and rng.random() < 0.2
        value = _value(
            topic,
            rng.choice(
                (_AMBIGUOUS_FORMATS if needs_keyword else _UNAMBIGUOUS_FORMATS)[topic]
            ),
            rng,
        )
        text += "".join(f"{_generate_word(rng)} " for _ in range(rng.randrange(8)))
        if needs_keyword or rng.random() < 0.3:
            text += rng.choice(CONTEXT_KEYWORDS[topic]) + rng.choice(
                (" ", ": ", " number ", " is ", " no. ", " me on ")
            )
        prefix, suffix = rng.choice(_PUNCTUATION_TEMPLATES).split("{}")
        if topic in KINDS:
            spans.append(Span(topic, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} "
    return Example(
        (text + _generate_word(rng)) if rng.random() < 0.8 else text.rstrip(), spans
    )


def _generate_list(rng: Random) -> Example:
    text = ""
    spans = []
    separator = rng.choice((", ", "; ", "\n", "\t", " | ", " ", " "))
    for kind in rng.choices(rng.choices(KINDS, k=2), k=rng.randint(2, 4)):
        value = _value(kind, rng.choice(_UNAMBIGUOUS_FORMATS[kind]), rng)
        spans.append(Span(kind, len(text), len(text + value)))
        text += value + separator
    return Example(text, spans)


def _generate_table_row(rng: Random) -> Example:
    cells = [
        _value("other", template, rng)
        for template in rng.choices(_TABLE_CELL_FORMATS, k=rng.randint(2, 7))
    ]
    return Example("".join(cell + rng.choice("    \n") for cell in cells), [])


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))


def _value(topic: str, template: str, rng: Random) -> str:
    """Generate a value from a template. Some checksums stay invalid, as mistyped card or account numbers are still PII."""
    value = "".join(_fill_placeholder(placeholder, rng) for placeholder in template)
    if topic == "card" and rng.random() < 0.6:
        return value[:-1] + str(
            -luhn_sum("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    if topic == "iban" and rng.random() < 0.9:
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:].replace(' ', '')):02}{value[4:]}"
    return value


def _fill_placeholder(placeholder: str, rng: Random) -> str:
    if alphabet := {
        "9": digits,
        "N": digits[2:],
        "H": digits + "abcdef",
        "U": ascii_uppercase,
    }.get(placeholder):
        return rng.choice(alphabet)
    if bounds := {"Y": (1950, 2030), "M": (1, 12), "D": (1, 28)}.get(placeholder):
        return f"{rng.randint(*bounds):02}"
    return (
        _generate_word(rng)
        if placeholder == "W"
        else str(rng.randint(0, 255)) if placeholder == "B" else placeholder
    )
