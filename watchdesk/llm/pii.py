"""Detect PII in text using strict rules plus a boosted-tree classifier over loosely matched candidates.

The classifier uses each candidate's format and context, so it can accept a phone number without a country code or a
mistyped card number while rejecting an order number, a date or part of a hash. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from watchdesk.llm.batches import map_texts
from watchdesk.llm.boosting import BoostedTrees
from watchdesk.llm.calibration import Calibration
from watchdesk.llm.pii_candidates import (
    KINDS,
    Span,
    featurize_candidates,
    find_rule_spans,
)
from watchdesk.llm.pii_examples import Example
from watchdesk.llm.redaction import redact

# Every rule and candidate generator requires one of these patterns, and most texts contain none.
_PREFILTER_PATTERN = r"(?i)[0-9@:]|[\[({]at[\])}]| at [^ .]+(\.[^\s]| ?[\[({]dot| dot )"
_CANDIDATE_BATCH_SIZE = 20_000
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean, probability: double>>"


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[Example],
        max_examples: int = 50_000,
        false_negative_cost: float = 2.0,
    ) -> PiiModel:
        """Train on at most ``max_examples`` short texts with labelled spans, e.g. from ``generate_synthetic_examples``.

        A quarter of the examples are held out to calibrate the scores and choose the minimum-cost probability
        threshold for each kind. A false negative costs ``false_negative_cost`` times as much as a false positive.
        """
        samples = [
            (span_features, span in true_spans, span.kind, index % 4 == 0)
            for index, (text, true_spans) in enumerate(islice(examples, max_examples))
            for span, span_features in featurize_candidates(text)
        ]
        if len({(label, is_holdout) for _, label, _, is_holdout in samples}) < 4:
            raise ValueError(
                "the examples give too few true and false candidates to learn from"
            )
        features, *rest = zip(*samples, strict=True)
        feature_matrix, (labels, kinds, is_holdout) = _build_feature_matrix(
            features
        ), map(np.array, rest)

        trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
        logits, labels, kinds = (
            trees.logits(feature_matrix[is_holdout]),
            labels[is_holdout],
            kinds[is_holdout],
        )
        calibration = Calibration.fit(logits, labels)
        probabilities = calibration.probability(logits)
        thresholds = {
            kind: _find_min_cost_threshold(
                probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def find(self, texts: pa.Array) -> list[list[dict]]:
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        )
        texts_by_row = dict(
            zip(
                candidate_rows.tolist(),
                texts.take(candidate_rows).to_pylist(),
                strict=True,
            )
        )
        accepted_spans = {row: [] for row in texts_by_row}
        for row, span, probability in self._accepted(texts_by_row):
            accepted_spans[row].append((probability, span))
        return [
            (
                _select_spans(texts_by_row[row], accepted_spans[row])
                if row in texts_by_row
                else []
            )
            for row in range(len(texts))
        ]

    def _accepted(
        self, texts_by_row: dict[int, str]
    ) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (row, *candidate)
            for row, text in texts_by_row.items()
            for candidate in featurize_candidates(text)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            logits = self.trees.logits(
                _build_feature_matrix([features for _, _, features in batch])
            )
            for (row, span, _), probability in zip(
                batch, self.calibration.probability(logits).tolist(), strict=True
            ):
                if probability >= self.thresholds[span.kind]:
                    yield row, span, probability


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted in ``KINDS`` order and then by start. A null text has no spans.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, a ``by_rule`` flag and, for model predictions,
    a ``probability``. Predicted spans never overlap each other and are never fully covered by rule-based spans.
    """
    return docs.select("doc_id", pii_spans(col("text"), model).alias("spans"))


def redact_pii(
    docs: DataFrame, model: PiiModel, replacement: str = "[PERSONAL]"
) -> DataFrame:
    """Replace PII spans with ``replacement`` and recompute ``n_chars`` for changed texts, keeping all rows and columns."""
    return redact(docs, pii_spans(col("text"), model), replacement)


def pii_spans(text: Column, model: PiiModel) -> Column:
    return map_texts(text, model.find, _SPANS_SCHEMA)


def _build_feature_matrix(features: list[bytes] | tuple[bytes, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(features), np.uint8).reshape(len(features), -1)


def _find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the optimum under perfect calibration."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        cost = false_negative_cost * np.sum(
            labels & (probabilities < threshold)
        ) + np.sum(~labels & (probabilities >= threshold))
        return cost, abs(threshold - 1 / (1 + false_negative_cost))

    return min((step / 20 for step in range(1, 20)), key=compute_cost)


def _select_spans(text: str, accepted_spans: list[tuple[float, Span]]) -> list[dict]:
    """Return rule-based spans, plus the most probable of any overlapping candidates unless rules fully cover it."""
    findings = [
        {**span._asdict(), "by_rule": True, "probability": None}
        for span in find_rule_spans(text)
    ]
    rule_mask = bytearray(len(text))
    model_mask = bytearray(len(text))
    for span in findings:
        rule_mask[span["start"] : span["end"]] = b"\1" * (span["end"] - span["start"])
    for probability, span in sorted(accepted_spans, reverse=True):
        if model_mask.find(1, span.start, span.end) < 0:
            model_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            if rule_mask.find(0, span.start, span.end) >= 0:
                findings.append(
                    {**span._asdict(), "by_rule": False, "probability": probability}
                )
    return sorted(
        findings,
        key=lambda span: (KINDS.index(span["kind"]), span["start"], span["end"]),
    )
