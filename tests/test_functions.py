"""Table-driven tests for key generation, type coercion, charset decoding and time arithmetic."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import at
from watchdesk.functions import charsets, coercion, keys, times
from watchdesk.runtime import create_local_dataframe


def evaluate(spark, expression, schema, inputs):
    records = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return dict(
        zip(
            inputs,
            (
                row[0]
                for row in create_local_dataframe(spark, records, schema)
                .select(expression)
                .collect()
            ),
        )
    )


def sha256_prefix(text, digits=8):
    return hashlib.sha256(text.encode()).hexdigest()[:digits]


def test_object_ids(spark):
    cases = {
        (None, 5): "unknown_id",
        (0, None): "unknown_id",
        (0, 99): "system_id",
        (1, 2): "412a4789",
        (-1, 5): sha256_prefix("-1-5"),
        (244, 80): "84547fa9",
        (982, 83): "84547fa9",
    }
    assert (
        evaluate(spark, keys.row_object_id(), "grp bigint, mdm bigint", cases) == cases
    )


def test_salted_ids_preserve_sentinel_values(spark):
    cases = {
        (1, 2): sha256_prefix("соль:1-2", 16),
        (0, 1): "system_id",
        (None, 1): "unknown_id",
    }
    assert (
        evaluate(spark, keys.row_object_id(16, "соль"), "grp bigint, mdm bigint", cases)
        == cases
    )
    with pytest.raises(ValueError, match="digits"):
        keys.row_object_id(65)


def test_string_keys_parse_grp_as_integer_and_keep_mdm_verbatim(spark):
    cases = {
        ("07", "5"): sha256_prefix("7-5"),
        (" +7 ", "5"): sha256_prefix("7-5"),
        ("7", "05"): sha256_prefix("7-05"),
        ("-07", "5"): sha256_prefix("-7-5"),
        ("abc", "5"): sha256_prefix("-1-5"),
        ("1.5", "я"): sha256_prefix("-1-я"),
        ("9" * 45, "1"): sha256_prefix("9" * 45 + "-1"),
        ("-00", "1"): "system_id",
        ("0", None): "unknown_id",
        (None, "1"): "unknown_id",
    }
    assert (
        evaluate(spark, keys.line_object_id(), "grp string, mdm string", cases) == cases
    )


def test_to_code_distinguishes_malformed_input_from_unrepresentable_numbers(spark):
    cases = {text: 7 for text in ("7", "+7", "07", "7.0", " 7 ", "0" * 45 + "7")}
    cases |= {
        text: None
        for text in (None, "", "x", "1F", "7d", "7,0", "1e2", "7\n", "+-7", "٧")
    }
    cases |= {
        "-0.0": 0,
        "-5": -5,
        "1.5": -1,
        "7." + "0" * 30 + "1": -1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): -1,
    }
    cases |= {"7.": 7, ".0": 0, "-.00": 0, ".5": -1, ".": None, "+": None, "7..": None}
    assert evaluate(spark, coercion.to_code(col("text")), "text string", cases) == cases


@pytest.mark.parametrize("junk", ["x", "1.5"])
def test_strict_bigint_cast_raises_on_non_integers(spark, junk):
    strict_cast = coercion.to_bigint_strict(col("text"), "outcome code")
    assert evaluate(spark, strict_cast, "text string", ["-3", None]) == {
        "-3": -3,
        None: None,
    }
    with pytest.raises(PySparkException, match="outcome code is not an integer"):
        evaluate(spark, strict_cast, "text string", [junk])


def test_parses_three_timestamp_formats(spark):
    cases = {
        "2016-02-29": at("2016-02-29"),
        " 29.02.2016 ": at("2016-02-29"),
        "2019-03-31 02:30:00": at("2019-03-31 02:30"),
    }
    invalid_timestamps = [
        "2015-02-29",
        "31.04.2016",
        "0000-01-01",
        "2016-01-01 24:00:00",
        "2016-01-01 23:59:60",
    ]
    cases |= dict.fromkeys(
        [
            *invalid_timestamps,
            None,
            "2016-1-1",
            "2016-01-01T10:00:00",
            "01.02.2016 10:00:00",
            "now",
        ]
    )
    assert (
        evaluate(spark, coercion.to_local_time(col("text")), "text string", cases)
        == cases
    )


def test_star_flag_is_true_only_on_exact_match(spark):
    cases = {"*": True, "* ": False, " ": False, "1": False, None: False}
    assert (
        evaluate(spark, coercion.parse_star_flag(col("text")), "text string", cases)
        == cases
    )


def test_windows_1251_decoding_matches_python_codec_for_every_byte(spark):
    cases = {
        bytes([byte]): bytes([byte]).decode("cp1251", errors="ignore") or None
        for byte in range(256)
    }
    assert (
        evaluate(spark, charsets.decode_windows_1251(col("raw")), "raw binary", cases)
        == cases
    )


def test_other_charsets_fall_back_to_strict_utf8(spark):
    # The truncated, overlong and surrogate sequences are deliberately invalid UTF-8.
    cases = {("я".encode(), charset): "я" for charset in ("UTF8", None, "win1251")}
    cases |= {(raw, None): None for raw in (b"\xd1", b"\xc0\xaf", b"\xed\xa0\x80")}
    decoded = charsets.decode(col("raw"), col("charset"))
    assert evaluate(spark, decoded, "raw binary, charset string", cases) == cases


@pytest.mark.parametrize(
    "step, cut",
    [(1, {"microsecond": 0}), (3600, {"minute": 0, "second": 0, "microsecond": 0})],
)
def test_floor_time_rounds_down_across_dst_and_before_epoch(spark, step, cut):
    timestamps = map(
        at,
        [
            "2019-03-31 02:30:00.999",
            "2019-10-27 02:59:59.5",
            "1969-12-31 23:59:59.999",
            "2017-01-01",
        ],
    )
    cases = {timestamp: timestamp.replace(**cut) for timestamp in timestamps} | {
        None: None
    }
    assert (
        evaluate(
            spark, times.floor_time(col("moment"), step), "moment timestamp_ntz", cases
        )
        == cases
    )


def test_durations_ignore_daylight_saving(spark):
    cases = {
        (at("2019-03-31 01:00"), at("2019-03-31 04:00")): 10800,
        (at("2019-01-02"), at("2019-01-01")): -86400,
    }
    elapsed = times.seconds_between(col("start"), col("end"))
    assert (
        evaluate(spark, elapsed, "start timestamp_ntz, end timestamp_ntz", cases)
        == cases
    )
