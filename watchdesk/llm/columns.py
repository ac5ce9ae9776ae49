"""Column expressions over whole texts. They use built-in functions only, and none is quadratic in text length."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    from_json,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(empty_if_null(text), lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested or large literal from JSON, passing it to Spark in a single call."""
    return from_json(lit(json.dumps(value)), data_type)


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling (Hillis-Steele). ``combine`` must be associative."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``found``.

    The pattern must not match the empty string. Offsets are zero-based code point positions, computed as the
    cumulative length of the matches and the gaps before them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        end_offsets = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            lambda a, b: a + b,
        )
        return zip_with(
            end_offsets,
            matches,
            lambda end, match: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("found"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
