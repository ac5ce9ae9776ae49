"""Column validation rules and helpers that split rows into accepted and rejected sets."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

BROKEN_RULE = "broken_rule"


@dataclass(frozen=True)
class Rule:
    """A column constraint: non-null if ``required``, and within ``0..highest`` if ``highest`` is set.

    ``parse`` converts a column stored as text to the value to validate.
    """

    column: str
    highest: int | None = None
    required: bool = True
    parse: Callable[[Column], Column] | None = None

    def missing(self) -> Column:
        """Check whether a required value is null. The result is never null."""
        return self._value().isNull() if self.required else lit(False)

    def out_of_range(self) -> Column:
        """Check whether a non-null value is outside the allowed range. The result is never null."""
        if self.highest is None:
            return lit(False)
        value = self._value()
        return value.isNotNull() & ~value.between(0, self.highest)

    def _value(self) -> Column:
        return self.parse(col(self.column)) if self.parse else col(self.column)


class ValidationResult(NamedTuple):
    """Accepted rows ready to load, and rejected rows in their original form plus a ``broken_rule`` column."""

    accepted: DataFrame
    rejected: DataFrame

    def then(
        self, transform: Callable[..., DataFrame], *args: object
    ) -> ValidationResult:
        """Apply ``transform`` to the accepted rows, leaving the rejected rows unchanged."""
        return ValidationResult(transform(self.accepted, *args), self.rejected)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule. For typed columns, the filter is pushed down to the scan."""
    return df.filter(
        reduce(
            operator.and_, (~rule.missing() & ~rule.out_of_range() for rule in rules)
        )
    )


def filter_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, with all violations listed in ``broken_rule``."""
    violations = {
        f"{rule.column} is missing": rule.missing() for rule in rules if rule.required
    }
    for rule in rules:
        if rule.highest is not None:
            violations[f"{rule.column} is not a whole number in 0..{rule.highest}"] = (
                rule.out_of_range()
            )
    reasons = concat_ws(
        "; ", *(when(condition, reason) for reason, condition in violations.items())
    )
    return df.filter(reduce(operator.or_, violations.values())).withColumn(
        BROKEN_RULE, reasons
    )


def validate_rows(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Split rows into accepted and rejected sets; every row is in exactly one."""
    return ValidationResult(
        filter_valid_rows(df, rules), filter_invalid_rows(df, rules)
    )
