"""Statistical tests of the null hypothesis that a token was drawn uniformly from its encoding's alphabet."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    call_function,
    cbrt,
    coalesce,
    exists,
    exp,
    get,
    least,
    lit,
    log,
    log1p,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from watchdesk.llm.columns import let, total

# (name, character classes) pairs, smallest alphabet first.
ENCODINGS = (
    ("hex", (digits, "abcdef")),
    ("hex", (digits, "ABCDEF")),
    ("base32", (ascii_uppercase, "234567")),
    ("base32", (ascii_lowercase, "234567")),
    ("base36", (ascii_uppercase, digits)),
    ("base36", (ascii_lowercase, digits)),
    ("base62", (ascii_uppercase, ascii_lowercase, digits)),
    ("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    ("base64url", (ascii_uppercase, ascii_lowercase, digits + "_-")),
)


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and ``classes`` of the smallest alphabet that matches the token.

    The token must use only that alphabet and contain a character from each of its first two classes. Returns null
    if nothing matches, e.g. for a number or a single-case word.
    """
    candidates = [
        when(
            token.rlike(
                f"^(?=.*[{classes[0]}])(?=.*[{classes[1]}])[{''.join(classes)}]++$"
            ),
            struct(lit(name).alias("name"), lit(list(classes)).alias("classes")),
        )
        for name, classes in ENCODINGS
    ]
    return coalesce(*candidates)


def log_p_value(token: Column, classes: Column) -> Column:
    """Return the token's log p-value under the randomness hypothesis, combining four tests with Fisher's method.

    Two tests are the between-class and within-class components of the alphabet's chi-squared statistic. The runs
    test checks the sequence of character classes, and the serial correlation test checks positions within the
    classes. Each measures a different property, so they are approximately independent.
    """

    def combine_tests(chars: Column) -> Column:
        neg_log_p_sum = -(
            _uniformity_test(token, chars, classes)
            + _runs_test(chars, classes)
            + _serial_test(chars, classes)
        )
        return let(neg_log_p_sum, lambda x: log(1 + x + x * x / 2 + x * x * x / 6) - x)

    return let(split(token, ""), combine_tests)


def _uniformity_test(token: Column, chars: Column, classes: Column) -> Column:
    length = size(chars)
    alphabet_size = F.length(array_join(classes, ""))

    def chi_squared(cells: Column, complement_counts: Column) -> Column:
        squares = zip_with(
            cells,
            complement_counts,
            lambda cell, complement_count: F.pow(length - complement_count, 2)
            / F.length(cell),
        )
        return total(squares) * alphabet_size / length - length

    between_class_chi2 = chi_squared(
        classes,
        transform(classes, lambda cell: F.length(_remove_characters(token, cell))),
    )
    total_chi2 = let(
        array_distinct(chars),
        lambda distinct_chars: chi_squared(
            distinct_chars,
            transform(distinct_chars, lambda char: F.length(replace(token, char))),
        ),
    )
    return let(
        between_class_chi2,
        lambda between_chi2: _log_chi_squared_tail(between_chi2, size(classes) - 1)
        + _log_chi_squared_tail(
            total_chi2 - between_chi2, alphabet_size - size(classes)
        ),
    )


def _remove_characters(token: Column, characters: Column) -> Column:
    return call_function("translate", token, characters, lit(""))


def _runs_test(chars: Column, classes: Column) -> Column:
    """Test for character class runs that are too long (words, identifiers) or too short (e.g. ``a1b2c3``)."""
    n_pairs = size(chars) - 1
    alphabet_size = F.length(array_join(classes, ""))
    p_same_pair, p_same_triple = (
        total(
            transform(
                classes,
                lambda char_class: F.pow(
                    F.length(char_class) / alphabet_size, run_length
                ),
            )
        )
        for run_length in (2, 3)
    )

    def is_same_class_as_next(char: Column, i: Column) -> Column:
        return exists(
            classes,
            lambda char_class: char_class.contains(char)
            & char_class.contains(get(chars, i + 1)),
        )

    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair * p_same_pair
    )
    return _log_two_sided_p_value(
        (size(F.filter(chars, is_same_class_as_next)) - n_pairs * p_same_pair)
        / sqrt(variance)
    )


def _serial_test(chars: Column, classes: Column) -> Column:
    """Test for serial correlation between adjacent characters, as in ``abcdef1234``."""

    def centered_position(char: Column) -> Column:
        matching_class = F.filter(
            classes, lambda char_class: char_class.contains(char)
        )[0]
        return let(
            matching_class,
            lambda char_class: (F.position(char, char_class) - 0.5)
            / F.length(char_class)
            - 0.5,
        )

    lag_product_sum = let(
        transform(chars, centered_position),
        lambda positions: total(
            transform(
                positions,
                lambda position, i: position * coalesce(get(positions, i + 1), lit(0)),
            )
        ),
    )
    return _log_two_sided_p_value(12 * lag_product_sum / sqrt(size(chars) - 1))


def _log_chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the log upper-tail probability using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return let(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance),
        lambda z: when(z > 0, _log_two_sided_p_value(z) - math.log(2)).otherwise(
            log1p(-exp(_log_two_sided_p_value(z)) / 2)
        ),
    )


def _log_two_sided_p_value(z_score: Column) -> Column:
    """Approximate the log two-sided p-value under the standard normal distribution.

    The p-value is accurate to 0.3% for any z-score (Borjesson and Sundberg, 1979).
    """
    return let(
        F.abs(z_score),
        lambda z: least(
            lit(0.0),
            -z * z / 2
            - log(math.sqrt(math.pi / 2) * (0.661 * z + 0.339 * sqrt(z * z + 5.51))),
        ),
    )
