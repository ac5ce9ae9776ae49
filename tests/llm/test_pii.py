"""Tests that the PII rules match reference regexes and the boosted trees improve recall with few false positives.

All addresses, numbers and names are synthetic.
"""

from __future__ import annotations

import hashlib
import re
import time
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    with_conflicting_columns,
    corpus,
    make_records,
    prose,
)
from tests.support import assert_same_rows
from watchdesk.llm import queries
from watchdesk.llm.boosting import BoostedTrees
from watchdesk.llm.calibration import Calibration, sigmoid
from watchdesk.llm.pii import PiiModel, redact_pii
from watchdesk.llm.pii_examples import generate_synthetic_examples


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            int("0246813579"[int(digit)] if i % 2 else digit)
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model() -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples())


def detect_pii_values(model: PiiModel, text: str) -> list[tuple[str, str]]:
    return [
        (span["kind"], text[span["start"] : span["end"]])
        for span in model.find(pa.array([text]))[0]
    ]


def test_rules_match_reference_regexes(spark, folder_of):
    rng = Random(0)
    parts = [
        *"@@..._+- (a😀٣",
        "b.c",
        "1",
        "0.7",
        "255.",
        "256.",
        "0009",
        "4242",
        "+1 ",
        "555",
    ]
    records = (
        make_records("".join(rng.choices(parts, k=300)) for _ in range(300))
        + EDGE_CASE_RECORDS
    )
    expected, spans_by_doc = [], {}
    for doc_id, text, *_ in records:
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
            ]
            for kind, (pattern, is_valid) in RULES.items()
        ]
        spans_by_doc[doc_id] = [span for spans in spans_by_kind for span in spans]
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind),
                hashlib.sha256(",".join(spans_by_doc[doc_id]).encode()).hexdigest(),
            )
        )

    report = queries.scan_pii(spark, folder_of(records)).collect()
    assert_same_rows([row[:6] for row in report], expected)
    for row in report:
        assert [
            span for span in row.spans.split(",") if span in spans_by_doc[row.doc_id]
        ] == spans_by_doc[row.doc_id]
    assert all(
        sum(row[col_index] for row in expected) > 3 for col_index in (1, 2, 3, 4)
    )


def test_recall_and_precision_on_held_out_examples(model):
    examples = list(generate_synthetic_examples(1500, seed=1))
    detections = model.find(pa.array([example.text for example in examples]))
    true_spans = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    predicted = {
        (i, span["kind"], span["start"], span["end"]): span["by_rule"]
        for i, spans in enumerate(detections)
        for span in spans
    }
    model_spans = {span for span, by_rule in predicted.items() if not by_rule}
    assert len(true_spans & predicted.keys()) >= 0.95 * len(true_spans)
    assert (
        len(true_spans & model_spans) >= 0.93 * len(model_spans) > 0.3 * len(true_spans)
    )


@pytest.mark.parametrize(
    "sentence, kind, value",
    [
        ("You can reach the desk on {} after noon.", "phone", "(415) 555-0132"),
        ("Tel: {}", "phone", "4155550132"),
        ("Order {} has shipped.", None, "4155550132"),
        ("They paid with {} twice.", "card", "4000 1234 5678 9011"),
        ("The tracking number {} is void.", None, "4000123456789011"),
        ("Write to {} for more.", "email", "kim.doe [at] example [dot] org"),
        ("It came from {} at night.", "ip", "2001:db8::8a2e:370:7334"),
        ("Pay into {} by May.", "iban", "DE89 3704 0044 0532 0130 00"),
        ("Their SSN is {}.", "ssn", "219-09-9999"),
        ("It was built on {} and costs little.", None, "2019-03-14 10:15:00"),
        ("The digest is {} here.", None, "9a0c4155550132123456f1e2d3c4b5a69788"),
        ("Some {} people live there.", None, "12 345 678"),
    ],
)
def test_detection_uses_format_and_context(model, sentence, kind, value):
    assert detect_pii_values(model, sentence.format(value)) == (
        [(kind, value)] if kind else []
    )


def test_model_adds_no_false_positives_on_numeric_table(model):
    rng = Random(5)
    table = "\n".join(
        " ".join(str(rng.randrange(10 ** rng.randint(1, 4))) for _ in range(10))
        for _ in range(300)
    )
    assert [
        span for span in model.find(pa.array([table]))[0] if not span["by_rule"]
    ] == []


@pytest.mark.parametrize(
    "kind, form", [("phone", "(415) 555-01{:02}"), ("ssn", "219-09-99{:02}")]
)
def test_pii_list_is_not_misclassified_as_numeric_table(model, kind, form):
    values = list(map(form.format, range(30)))
    assert detect_pii_values(model, "\n".join(values)) == [
        (kind, value) for value in values
    ]


@pytest.mark.parametrize(
    "run", ["a", "1", "1.", "a.", "@", " at a", "+1 ", "a dot ", ":"]
)
def test_repetitive_input_is_scanned_in_linear_time(model, run):
    start_time = time.process_time()
    assert ("email", "kim@example.org") in detect_pii_values(
        model, run * 20_000 + "\nkim@example.org"
    )
    assert time.process_time() - start_time < 20


def test_redaction_changes_only_pii(spark, model):
    prefix = prose(0)
    pii_records = make_records([f"{prefix} kim@example.org, call 415-555-0132"])
    redacted = redact_pii(
        with_conflicting_columns(corpus(spark, pii_records + EDGE_CASE_RECORDS)), model
    )
    expected = with_conflicting_columns(
        corpus(
            spark,
            make_records([f"{prefix} [PERSONAL], call [PERSONAL]"]) + EDGE_CASE_RECORDS,
        )
    )
    assert redacted.dtypes == expected.dtypes
    assert_same_rows(redacted.collect(), expected.collect())


def test_fit_rejects_too_few_examples():
    with pytest.raises(ValueError, match="too few"):
        PiiModel.fit([])


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(3000, 4), dtype=np.uint8)
    labels = (features[:, 0] > 6) ^ (features[:, 2] > 2)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], trees=10, depth=3)
    assert np.array_equal(trees.logits(features[2000:]) > 0, labels[2000:])


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    calibration = Calibration.fit(
        scores, rng.random(len(scores)) < sigmoid(2 * scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)
