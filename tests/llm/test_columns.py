"""Tests comparing the text column expressions with pure Python reference implementations."""

from __future__ import annotations

import re
from itertools import accumulate
from random import Random

from pyspark.sql.functions import col

from watchdesk.llm.columns import find_match_spans, prefix_scan
from watchdesk.llm.redaction import replace_spans
from watchdesk.runtime import create_local_dataframe


def test_prefix_scan_computes_running_sums_for_varying_lengths(spark):
    arrays = [(list(range(1, size)),) for size in range(1, 40)]
    running_sums = create_local_dataframe(spark, arrays, "values array<int>").select(
        prefix_scan(col("values"), lambda a, b: a + b)
    )
    assert [row[0] for row in running_sums.collect()] == [
        list(accumulate(values)) for (values,) in arrays
    ]


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "ab", "😀aab😀b😀aaab", "ab " * 5000]
    actual = (
        create_local_dataframe(spark, zip(texts), "text string")
        .select(find_match_spans(col("text"), "a+b"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [(*match.span(), match[0]) for match in re.finditer("a+b", text)]
        for text in texts
    ]


def test_replace_spans_emits_one_marker_per_merged_span(spark):
    rng = Random(0)
    text = "a😀\ufeffdéfg\ufeffij"
    cases = [(None, [])]
    expected = [None]
    for _ in range(200):
        spans = [
            dict(zip(("start", "end"), sorted(rng.sample(range(11), 2))))
            for _ in range(rng.randrange(4))
        ]
        masked_positions = {
            pos for span in spans for pos in range(span["start"], span["end"])
        }
        cases.append((text, spans))
        expected.append(
            re.sub(
                "#+",
                "#",
                "".join(
                    "#" if pos in masked_positions else char
                    for pos, char in enumerate(text)
                ),
            )
        )
    df = create_local_dataframe(
        spark, cases, "text string, spans array<struct<start: int, end: int>>"
    )
    assert [
        row[0]
        for row in df.select(replace_spans(col("text"), col("spans"), "#")).collect()
    ] == expected
