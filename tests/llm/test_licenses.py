"""Tests comparing exact phrase and seeded fuzzy notice matching with brute-force search. Typos are intentional."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_RECORDS, make_records, prose
from tests.support import assert_same_rows, rows
from watchdesk.llm import queries
from watchdesk.llm.licenses import NOTICES, PHRASES, LicenseScanner, normalize_words

SCANNER = LicenseScanner(PHRASES, NOTICES, 11)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_phrase_scan_matches_brute_force_search(spark, folder_of):
    rng = Random(0)
    parts = [
        "CC",
        "by",
        "cc-BY",
        "General\nPublic_License",
        "all rights",
        "reserved",
        *"é😀K4 -.\x00\x7f  ",
    ]
    records = (
        make_records("".join(rng.choices(parts, k=40)) for _ in range(300))
        + EDGE_CASE_RECORDS
    )
    expected = []
    for doc_id, text, *_ in records:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        labels_by_start = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        first = min(labels_by_start, default=None)
        last = max(labels_by_start, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_start),
                first,
                last,
                ",".join(sorted(set(labels_by_start.values()))),
            )
        )

    report = queries.scan_licenses(spark, folder_of(records)).collect()
    assert_same_rows([row[:6] for row in report], expected)
    for row in (row for row in report if row.n_base):
        assert row.score == 1 and set(row.base_labels.split(",")) <= set(
            row.labels.split(",")
        )


@pytest.mark.parametrize(
    "wording", ["MIT License", "Tous droits réservés", "Lesser General Public License"]
)
def test_notice_matches_iff_a_word_span_is_within_max_edit_distance(wording):
    rng = Random(wording)
    scanner = LicenseScanner({}, {wording: "label"}, 11)
    normalized = normalize_words(wording)
    for _ in range(150):
        mutated = wording
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(["", "x", "é", " "])
                + mutated[pos + rng.randrange(2) :]
            )
        text = f"{prose(mutated, rng.randrange(2))} {mutated} {prose(wording, rng.randrange(2))}"
        words = normalize_words(text).split(" ")
        candidates = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(
            edit_distance(normalized, candidate) for candidate in candidates
        )
        actual = [notice["edits"] for notice in scanner.scan(text)["notices"]]
        assert actual == (
            [min_distance] if min_distance <= round(len(normalized) / 11) else []
        ), text


def test_span_offsets_refer_to_original_text():
    text = "😀 -- (Relaesed   under the\nM1T license), é. ALL RIGHTS RESERVD"
    actual = [
        (notice["label"], text[notice["start"] : notice["end"]], notice["edits"])
        for notice in SCANNER.scan(text)["notices"]
    ]
    assert actual == [("mit", "M1T license", 1), ("reserved", "ALL RIGHTS RESERVD", 1)]


def test_repeated_notices_hit_the_cache_and_are_all_reported():
    scanner = LicenseScanner(PHRASES, NOTICES, 11)
    line = "Under the Genral Public License.\n"
    notices = scanner.scan(line * 2000)["notices"]
    assert [(notice["start"], notice["end"]) for notice in notices] == [
        (33 * i + 10, 33 * i + 31) for i in range(2000)
    ]
    assert scanner.closest_match.cache_info().misses < 100


def test_ordinary_text_has_no_false_positives():
    near_misses = " a transmit license, the general public, all rights of way"
    assert SCANNER.scan(prose(0, 20_000) + near_misses)["notices"] == []


def test_report_includes_labels_from_fuzzy_matches(spark, folder_of):
    texts = [
        prose(0, 5000) + " GNU Genral Public Licence",
        "Licensed under CC BY-NC 4.0.",
        None,
    ]
    report = rows(
        queries.scan_licenses(spark, folder_of(make_records(texts))),
        "doc_id",
        "base_labels",
        "labels",
        "score",
    )
    assert report == [
        (0, "", "gpl", pytest.approx(20 / 22)),
        (1, "cc-by", "cc-by,cc-by-nc", 1),
        (2, "", "", 0),
    ]
