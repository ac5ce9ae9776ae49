"""Detect license notices in text, tolerating typos, OCR errors and line breaks.

Texts and notices are normalized to lowercase words separated by single spaces. A notice that allows ``k`` edits is
split into ``k + 1`` seeds, so every match contains at least one seed exactly. An Aho-Corasick automaton finds all
seeds in a single pass, and the ``regex`` library's fuzzy matching runs only on the short windows around them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchdesk.llm.batches import map_texts

# Phrases matched exactly after normalization, mapped to their license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Common wordings of short notices, mapped to their license labels.
NOTICES = {
    "All rights reserved": "reserved",
    "Alle Rechte vorbehalten": "reserved",
    "Tous droits réservés": "reserved",
    "Todos los derechos reservados": "reserved",
    "General Public License": "gpl",
    "Lesser General Public License": "lgpl",
    "Affero General Public License": "agpl",
    "GNU Free Documentation License": "gfdl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "Apache License": "apache",
    "Licensed under the Apache License, Version 2.0": "apache",
    "MIT License": "mit",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person": "mit",
    "BSD License": "bsd",
    "Redistribution and use in source and binary forms": "bsd",
    "Creative Commons Attribution": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "Attribution-ShareAlike": "cc-by-sa",
    "CC BY-NC": "cc-by-nc",
    "Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Attribution-NoDerivatives": "cc-by-nd",
    "CC0 1.0": "cc0",
    "released into the public domain": "public-domain",
}

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

# Notices are boilerplate, so the same windows are verified repeatedly.
MATCH_CACHE_SIZE = 4096

_FINDINGS_SCHEMA = """
    n_words bigint,
    phrases array<struct<label: string, word: bigint>>,
    notices array<struct<label: string, start: int, end: int, edits: int, likeness: double>>
"""


def find_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    characters_per_edit: int = 11,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and matched ``phrases`` and ``notices``, ordered by position.

    A phrase match has a ``label`` and the zero-based index of its first ``word``. A notice matches on word
    boundaries and allows one edit per ``characters_per_edit`` characters, rounded, or none if it is shorter than
    that. A notice match has a ``label``, ``start`` and ``end`` code point offsets in the original text, the number
    of ``edits``, and a similarity score (``likeness``) from 0 to 1. A null or empty text has no words and no
    matches. No shuffle is required.
    """

    def scan_batch(texts: pa.Array) -> list[dict]:
        scanner = LicenseScanner(phrases, notices, characters_per_edit)
        return [scanner.scan(text) for text in texts.to_pylist()]

    return docs.select(
        "doc_id", map_texts(col("text"), scan_batch, _FINDINGS_SCHEMA).alias("found")
    ).select("doc_id", "found.*")


def normalize_words(text: str) -> str:
    """Lowercase ASCII letters, split on non-alphanumeric ASCII characters, and join the words with single spaces."""
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class _NoticeMatcher:
    label: str
    wording: str
    max_edits: int

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed with its end offset in the wording."""
        bounds = [
            len(self.wording) * i // (self.max_edits + 1)
            for i in range(self.max_edits + 2)
        ]
        return ((self.wording[start:end], end) for start, end in pairwise(bounds))

    def reach(self, expected_start: int) -> slice:
        """Return the window covering any match within ``max_edits`` of ``expected_start``, plus surrounding spaces."""
        margin = self.max_edits + 1
        return slice(
            max(0, expected_start - margin), expected_start + len(self.wording) + margin
        )

    def closest_match(self, window_text: str) -> tuple[int, int, int] | None:
        """Return the edit count, start and end of the best match in a short text window, or None."""
        # Bigram prefilter: an edit changes at most two character bigrams, so there are no false negatives.
        if (
            sum(
                left + right not in window_text
                for left, right in pairwise(self.wording)
            )
            > 2 * self.max_edits
        ):
            return None
        best_match, edit_limit = None, self.max_edits
        while edit_limit >= 0 and (
            match := regex.search(
                f" ((?:{self.wording}){{e<={edit_limit}}}) ", window_text
            )
        ):
            best_match = (sum(match.fuzzy_counts), *match.span(1))
            edit_limit = best_match[0] - 1
        return best_match


class LicenseScanner:
    """Scan one text at a time for license phrases and notices."""

    def __init__(
        self,
        phrases: Mapping[str, str],
        notices: Mapping[str, str],
        characters_per_edit: int,
    ) -> None:
        self.phrases = {
            f" {normalize_words(phrase)} ": label for phrase, label in phrases.items()
        }
        matchers_by_seed = defaultdict(list)
        for raw_wording, label in notices.items():
            wording = normalize_words(raw_wording)
            max_edits = (
                round(len(wording) / characters_per_edit)
                if len(wording) >= characters_per_edit
                else 0
            )
            matcher = _NoticeMatcher(label, wording, max_edits)
            for seed, end in matcher.seeds():
                matchers_by_seed[seed].append((matcher, end))
        self.seeds = ahocorasick.Automaton()
        for seed, matchers in matchers_by_seed.items():
            self.seeds.add_word(seed, matchers)
        self.seeds.make_automaton()
        self.closest_match = lru_cache(MATCH_CACHE_SIZE)(_NoticeMatcher.closest_match)

    def scan(self, text: str) -> dict:
        normalized_text = normalize_words(text)
        padded_text = f" {normalized_text} "
        return {
            "n_words": normalized_text.count(" ") + bool(normalized_text),
            "phrases": self._phrases_in(padded_text),
            "notices": _map_to_original_offsets(text, self._notices_in(padded_text)),
        }

    def _phrases_in(self, text: str) -> list[dict]:
        occurrences = sorted(
            (offset, label)
            for phrase, label in self.phrases.items()
            for offset in _find_occurrences(text, phrase)
        )
        findings, word_index, prev_offset = [], 0, 0
        for offset, label in occurrences:
            word_index = word_index + text.count(" ", prev_offset, offset)
            prev_offset = offset
            findings.append({"label": label, "word": word_index})
        return findings

    def _notices_in(self, text: str) -> list[dict]:
        """Find notices in normalized text, keeping the most similar of any overlapping matches with the same label."""
        seed_hits = self.seeds.iter(text) if len(self.seeds) else ()
        candidates = {
            (matcher, last_index + 1 - seed_end)
            for last_index, matchers in seed_hits
            for matcher, seed_end in matchers
        }
        verified = []
        for matcher, expected_start in candidates:
            window = matcher.reach(expected_start)
            if match := self.closest_match(matcher, text[window]):
                edits, start, end = match
                similarity = 1 - edits / len(matcher.wording)
                verified.append(
                    (
                        matcher.label,
                        window.start + start,
                        window.start + end,
                        edits,
                        similarity,
                    )
                )

        deduplicated: list[dict] = []
        for label, start, end, edits, similarity in sorted(verified):
            finding = {
                "label": label,
                "start": start,
                "end": end,
                "edits": edits,
                "likeness": similarity,
            }
            if (
                not deduplicated
                or deduplicated[-1]["label"] != label
                or deduplicated[-1]["end"] <= start
            ):
                deduplicated.append(finding)
            elif similarity > deduplicated[-1]["likeness"]:
                deduplicated[-1] = finding
        return sorted(
            deduplicated, key=lambda finding: (finding["start"], finding["label"])
        )


def _find_occurrences(text: str, phrase: str) -> Iterator[int]:
    offset = -1
    while (offset := text.find(phrase, offset + 1)) >= 0:
        yield offset


def _map_to_original_offsets(text: str, notices: list[dict]) -> list[dict]:
    """Map offsets in the normalized text, which has a leading space, back to the original text, in place."""
    if notices:
        starts, ends = np.fromiter(
            (word.span() for word in WORD.finditer(text)), (np.int64, 2)
        ).T
        normalized_ends = np.cumsum(ends - starts + 1)
        for notice in notices:
            notice["start"] = int(
                starts[np.searchsorted(normalized_ends, notice["start"], "right")]
            )
            notice["end"] = int(ends[np.searchsorted(normalized_ends, notice["end"])])
    return notices
