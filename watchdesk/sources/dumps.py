"""Parsing of card table text dumps: one pipe-delimited record per line, in one of two character sets."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    decode,
    encode,
    get,
    length,
    lit,
    octet_length,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from watchdesk.functions import charsets, coercion
from watchdesk.functions.coercion import MAX_BIGINT, MAX_CODE
from watchdesk.functions.text import null_if_empty
from watchdesk.operators.validation import (
    BROKEN_RULE,
    Rule,
    ValidationResult,
    validate_rows,
)
from watchdesk.runtime import with_computed_once

FIELDS = "grp mdm naimobj adrobj kodorg kateg tipobj guard blkhardware created datazakl ndog".split()

OK = "ok"

CODE_RULES = (
    Rule("client_id", MAX_BIGINT),
    Rule("kateg_code", MAX_CODE),
    Rule("guard_code", MAX_CODE),
    Rule("hardware_code", MAX_CODE, required=False),
)
LINE_RULES = (*CODE_RULES, Rule("created_date"))


def line_status() -> Column:
    """Classify a line as ``empty``, ``bad_encoding``, ``bad_fields`` (not 12 fields) or ``ok`` without decoding it."""
    # Counting bytes is safe: in both character sets, the pipe byte never occurs inside another character.
    raw_line = col("raw_line")
    delimiter_count = length(raw_line) - octet_length(
        replace(raw_line.cast("string"), lit("|"))
    )
    return (
        when(coalesce(length(raw_line), lit(0)) == 0, "empty")
        .when(~charsets.is_decodable(raw_line, col("charset")), "bad_encoding")
        .when(delimiter_count != len(FIELDS) - 1, "bad_fields")
        .otherwise(OK)
    )


def parse_well_formed_lines(dump: DataFrame) -> DataFrame:
    """Parse well-formed lines into twelve untrimmed string columns."""
    field_array = split(charsets.decode(col("raw_line"), col("charset")), r"\|")
    decoded = with_computed_once(
        dump.filter(line_status() == OK), field_array.alias("fields")
    )
    fields = (
        null_if_empty(get("fields", index)).alias(name)
        for index, name in enumerate(FIELDS)
    )
    return decoded.select("line_id", "dumped_at", *fields)


def get_malformed_lines(dump: DataFrame) -> DataFrame:
    """Return malformed lines with their raw bytes and status."""
    classified = dump.select(
        "line_id",
        "dumped_at",
        "charset",
        "raw_line",
        line_status().alias("line_status"),
    )
    return classified.filter(col("line_status") != OK)


def extract_line_keys(dump: DataFrame) -> DataFrame:
    """Extract ``grp`` and ``mdm`` from every line whose first two fields decode, even if the rest is malformed.

    ``key_is_whole`` is false if the line ends within the key, in which case the key may be truncated.
    """
    # Latin-1 round-trips every byte, so the line can be split before decoding with its actual charset.
    line = decode("raw_line", "ISO-8859-1")
    key = charsets.decode(
        encode(substring_index(line, "|", 2), "ISO-8859-1"), col("charset")
    )
    keyed_lines = with_computed_once(dump, split(key, r"\|").alias("key")).filter(
        size("key") == 2
    )
    key_columns = (
        null_if_empty(get("key", index)).alias(name)
        for index, name in enumerate(FIELDS[:2])
    )
    return keyed_lines.select(
        "dumped_at", *key_columns, line.rlike(r"\A[^|]*\|[^|]*\|").alias("key_is_whole")
    )


def extract_line_owners(lines: DataFrame) -> DataFrame:
    """Return each parsed or malformed line as a ``line`` struct, with its leading ``grp`` and ``mdm`` and its ``clients``.

    Concatenated lines yield several client IDs. A line that ends before or within the client field yields none.
    """
    arrays_by_column = {
        "raw_line": split(decode("raw_line", "ISO-8859-1"), r"\|"),
        "kodorg": array(*FIELDS),
    }
    fields = coalesce(
        *(
            field_array
            for column, field_array in arrays_by_column.items()
            if column in lines.columns
        )
    )
    field_count = size("fields")
    client_index = FIELDS.index("kodorg")

    def is_client_field(_: Column, index: Column) -> Column:
        # When two lines are concatenated, the last field of one merges with the first field of the next.
        matches_from_start = (index % (len(FIELDS) - 1) == client_index) & (
            index < field_count - 1
        )
        return matches_from_start | (
            (field_count > len(FIELDS))
            & (index == field_count - len(FIELDS) + client_index)
        )

    client_ids = array_compact(
        transform(F.filter("fields", is_client_field), coercion.to_integer)
    )
    key_columns = (
        null_if_empty(get("fields", index)).alias(name)
        for index, name in enumerate(FIELDS[:2])
    )
    split_lines = lines.select(struct("*").alias("line"), fields.alias("fields"))
    return split_lines.select("line", *key_columns, client_ids.alias("clients"))


def with_typed_fields(lines: DataFrame) -> DataFrame:
    """Add numeric and date columns, cast to the warehouse types, to well-formed lines.

    Unparseable values become null. Out-of-range numbers also become null and are counted in ``unfit_numbers``.
    """
    out_of_range_count = reduce(
        operator.add, (rule.out_of_range().cast("int") for rule in CODE_RULES)
    )
    return _narrowed(
        _with_parsed_fields(lines).withColumn("unfit_numbers", out_of_range_count)
    )


def validate_lines(lines: DataFrame) -> ValidationResult:
    """Add typed columns to well-formed lines, rejecting lines with out-of-range numbers or missing required values."""
    accepted, rejected = validate_rows(_with_parsed_fields(lines), LINE_RULES)
    return ValidationResult(
        _narrowed(accepted), rejected.select(*lines.columns, BROKEN_RULE)
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    return with_computed_once(
        lines,
        coercion.to_code(col("kodorg")).alias("client_id"),
        coercion.to_code(col("kateg")).alias("kateg_code"),
        coercion.to_code(col("guard")).alias("guard_code"),
        coercion.to_code(col("blkhardware")).alias("hardware_code"),
        coercion.to_local_time(col("created")).alias("created_date"),
        coercion.to_date(col("datazakl")).alias("contract_date"),
    )


def _narrowed(parsed: DataFrame) -> DataFrame:
    def downcast_or_null(rule: Rule) -> Column:
        value = when(~rule.out_of_range(), col(rule.column))
        return value.cast("smallint") if rule.highest == MAX_CODE else value

    return parsed.withColumns(
        {rule.column: downcast_or_null(rule) for rule in CODE_RULES}
    )
