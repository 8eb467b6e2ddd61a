"""Tests for column expressions. All names, contact details and malformed strings are synthetic."""

import bisect
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from loadbay.functions import dates, json_values, money, parsing, text
from loadbay.functions.ranges import bucket_index
from loadbay.operators.json_objects import with_json_object
from tests.awkward import INVALID_TIMES, INFINITY, NAN, NBSP, NOT_JSON_OBJECTS
from tests.support import assert_rows, make_df

CLEANING_CASES = {
    text.standard_name: {
        f"\tANN{NBSP} Lee\n": "ann lee",
        "ΟΔΟΣ": "οδος",
        " \r": None,
        None: None,
    },
    text.standard_email: {
        " A@B.org\t": "a@b.org",
        "a b@c": None,
        "a@b@c": None,
        "@c": None,
    },
    text.standard_phone: {"+999 (0) 123": "9990123", "123456": None, "١٢٣٤٥٦٧": None},
    text.standard_code: {f"{NBSP}xa\t": "XA", "ß": "SS", " ": None},
    text.text_pattern: {
        "29.02.2024": "99.99.9999",
        " Zoë-7 ": " a-9 ",
        "": "",
        None: None,
    },
}
PARSING_CASES = {
    parsing.parse_id: {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "-1": None,
        "1\n": None,
    },
    parsing.parse_money: {
        "-1.5": Decimal("-1.5"),
        "1.234": None,
        ".5": None,
        "1e2": None,
    },
    parsing.parse_date: {
        "29.02.2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "29.02.2023": None,
        "0000-01-01": None,
        "2024-2-9": None,
    },
    parsing.parse_yes_no: {"YES": True, "0": False, "yeſ": None, "t": None},
    parsing.parse_zoned_time: {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:10:00+00:30": datetime(2023, 12, 31, 23, 40),
        "2024-01-01T00:10:00-18:00": datetime(2024, 1, 1, 18, 10),
        **dict.fromkeys(INVALID_TIMES),
    },
}


def make_single_column_df(spark, data_type, values):
    return make_df(spark, f"value {data_type}", [(value,) for value in values])


@pytest.mark.parametrize("function", [*CLEANING_CASES, *PARSING_CASES])
def test_cleaning_and_parsing_are_strict(spark, function):
    cases = (CLEANING_CASES | PARSING_CASES)[function]
    df = make_single_column_df(spark, "string", cases)
    assert_rows(df.select("value", function(F.col("value"))), cases.items())


@pytest.mark.parametrize("function", CLEANING_CASES)
def test_cleaning_is_idempotent(spark, function):
    df = make_single_column_df(spark, "string", CLEANING_CASES[function])
    cleaned_twice = function(function(F.col("value")))
    assert_rows(df.select("value", cleaned_twice), CLEANING_CASES[function].items())


def test_case_conversion_uses_locale_independent_unicode_rules(spark):
    letters = [chr(code) for code in range(0xC0, 0x590) if chr(code).isalpha()]
    words = [f"A{letter}" for letter in letters if letter.swapcase() != letter]
    result = make_single_column_df(spark, "string", words).select(
        text.standard_name("value"), text.standard_code("value")
    )
    assert_rows(result, [(word.lower(), word.upper()) for word in words])


def test_double_to_decimal_rounds_from_string_representation(spark):
    rng = random.Random(0)
    finite = [1.005, -2.675, 9999999999.994]
    finite += [round(rng.uniform(-1e9, 1e9), rng.randrange(5)) for _ in range(500)]
    df = make_single_column_df(
        spark, "double", [*finite, NAN, INFINITY, 1e10, 1e300, None]
    )
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in finite
    ]
    result = df.select(money.double_to_decimal(F.col("value"), 12))
    assert_rows(result, zip(expected + [None] * 5))


def test_from_cents_is_exact_up_to_max_bigint(spark):
    cents = make_single_column_df(spark, "bigint", [2**63 - 1, -1])
    expected = [Decimal("92233720368547758.07"), Decimal("-0.01")]
    assert_rows(cents.select(money.from_cents(F.col("value"))), zip(expected))


def test_timestamp_conversion_ignores_session_time_zone_dst(spark):
    epoch = datetime(1970, 1, 1)
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 11, 5, 1, 30),
        datetime.min,
        datetime.max,
    ]
    timestamp_col = dates.ntz_to_timestamp(F.col("value"))
    result = make_single_column_df(spark, "timestamp_ntz", timestamps).select(
        dates.timestamp_to_ntz(timestamp_col),
        dates.time_bucket_index(F.col("value"), timedelta(hours=1)),
    )
    assert_rows(result, [(ts, (ts - epoch) // timedelta(hours=1)) for ts in timestamps])


def test_date_parts_follow_iso_8601_at_year_boundaries(spark):
    days = [
        date(year, 1, 1) + timedelta(n)
        for year in range(2019, 2028)
        for n in range(-4, 4)
    ]
    result = make_single_column_df(spark, "date", days).select(
        "value", *dates.date_parts("value")
    )
    assert_rows(
        result.select("value", "iso_year", "iso_week", "iso_weekday"),
        [(day, *day.isocalendar()) for day in days],
    )


@pytest.mark.parametrize("cut_count", [0, 1, 2, 7, 8])
def test_bucket_index_matches_bisect_right(spark, cut_count):
    boundaries = [2 * n + 1 for n in range(cut_count)]
    bucket = bucket_index(
        F.col("id"), F.lit(boundaries).cast("array<bigint>"), cut_count
    )
    expected = [(value, bisect.bisect_right(boundaries, value)) for value in range(20)]
    assert_rows(spark.range(20).select("id", bucket), expected)


def test_only_single_complete_json_object_is_accepted(spark):
    objects = [
        "{}",
        ' \t{"k": [1, {"z": "]"}]}\r\n',
        '{"memo": "' + "x" * 100_000 + '"}',
    ]
    df = make_single_column_df(spark, "string", [*objects, *NOT_JSON_OBJECTS])
    valid_df = with_json_object(df, "value", "body").filter(F.isnotnull("body"))
    assert_rows(valid_df.select("value"), zip(objects))


def test_json_accessors_do_not_coerce_types(spark):
    cases = {
        "7": ("number", 7, None, None),
        "7.0": ("number", None, None, None),
        str(2**63): ("number", None, None, None),
        '"7"': ("string", None, "7", None),
        '"[1]"': ("string", None, "[1]", None),
        "true": ("boolean", None, None, None),
        "null": ("null", None, None, None),
        "[7, null]": ("array", None, None, 2),
        "{}": ("object", None, None, None),
    }
    body = F.col("body")
    df = make_single_column_df(
        spark, "string", [f'{{"k": {value}}}' for value in cases]
    )
    result = with_json_object(df, "value", "body").select(
        json_values.json_type(json_values.json_member(body, "$.k")),
        json_values.json_integer(body, "$.k"),
        json_values.json_string(body, "$.k"),
        F.array_size(json_values.json_array(body, "$.k")),
    )
    assert_rows(result, cases.values())
