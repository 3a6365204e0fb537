"""Tests for scalar type conversions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventquay.functions import conversions, json_text, utc
from tests.support.builders import make_df
from tests.support.compare import collect_tuples


def moment(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def unparseable_cases(*texts: str) -> dict:
    return dict.fromkeys([*texts, "", None])


TIMES = {
    "2024-01-01T10:00:00.123456": moment(2024, 1, 1, 10, 0, 0, 123456),
    "2024-01-01T10:00:00.9999999": moment(2024, 1, 1, 10, 0, 0, 999999),
    "2024-01-01T10:00:00+02:00": moment(2024, 1, 1, 8),
    "2024-01-01T10:00-0530": moment(2024, 1, 1, 15, 30),
    "2024-01-01T10:00Z": moment(2024, 1, 1, 10),
    " 2024-01-01 10:00 ": moment(2024, 1, 1, 10),
    "2025-03-09T02:30:00": moment(2025, 3, 9, 2, 30),
    "2024-02-29": moment(2024, 2, 29),
    "2024-02": moment(2024, 2, 1),
    "2024": moment(2024, 1, 1),
} | unparseable_cases(
    *(
        "2024-02-30T00:00:00",
        "2024-01-01T24:00",
        "2024-13",
        "0000-01-01",
        "2024-01-01T10",
    ),
    *("1704103200", "123456", "12:30", "01/02/2024", "now", "epoch", "junk"),
)
EPOCH_TIMES = {
    "1704103200": moment(2024, 1, 1, 10),
    "1704103200123": moment(2024, 1, 1, 10, 0, 0, 123000),
} | unparseable_cases("170410320", "17041032001", " 1704103200", "1704103200\n", "2024")
PRICES = {
    "19.995": Decimal("20.00"),
    "19.994999999999999999999": Decimal("19.99"),
    "-1.005": Decimal("-1.01"),
    " 1e2 ": Decimal(100),
    "2.5E-1": Decimal("0.25"),
    ".5": Decimal("0.50"),
    "99999999.99": Decimal("99999999.99"),
} | unparseable_cases("99999999.995", "1e999999999", "abc", "NaN", "1,5", "$5", "٥")
QUANTITIES = {
    "3": 3,
    " +3 ": 3,
    "-2": -2,
    "007": 7,
    "2147483647": 2**31 - 1,
} | unparseable_cases("3.0", "3.7", "1e2", "2147483648", "two")
FLAGS = (
    dict.fromkeys(["true", "TRUE", "t", " yes ", "y", "1"], True)
    | dict.fromkeys(["false", "F", "No", "n", "0"], False)
    | unparseable_cases("on", "2")
)


def applied(spark, column_fn, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_tuples(df.select("text", column_fn("text").alias("value"))))


@pytest.fixture(params=["true", "false"])
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    ("convert", "expected"),
    [
        (conversions.parse_time, TIMES),
        (conversions.parse_epoch_time, EPOCH_TIMES),
        (conversions.to_price, PRICES),
        (conversions.to_quantity, QUANTITIES),
        (conversions.to_flag, FLAGS),
    ],
)
def test_conversion_returns_typed_value_or_null(spark, ansi_mode, convert, expected):
    assert applied(spark, convert, expected) == expected


def test_is_json_requires_exactly_one_complete_value(spark):
    expected = dict.fromkeys(
        ["{}", ' {"a": [1]} ', "[]", '"x"', "17", "null", "true"], True
    )
    # Synthetic malformed JSON documents.
    malformed = [
        None,
        "",
        " ",
        "oops",
        '{"a":',
        "17 apples",
        "{} {}",
        "1,2",
        "1],[2",
        "{'a': 1}",
    ]
    expected |= dict.fromkeys([*malformed, "NaN", '"\t"'], False)
    assert applied(spark, json_text.is_json, expected) == expected


def test_metadata_fields_are_extracted_only_from_complete_objects(spark):
    expected = {
        '{"device": " x ", "other": 1}': " x ",
        '{"device": 5}': "5",
        '{"device": {"os": true}}': '{"os":true}',
    } | unparseable_cases(
        '{"Device": "x"}', '{"device": null}', '[{"device": "x"}]', '{"device": "x", "'
    )
    assert (
        applied(spark, lambda text: json_text.parse_metadata(text).device, expected)
        == expected
    )


def test_metadata_numbers_preserve_original_formatting(spark):
    numbers = [
        "12345678.9",
        "1.50",
        "1e2",
        "1e999",
        "-0",
        "0.12345678901234567890123",
        "-1.0E+05",
    ]
    expected = {f'{{"location": {number}}}': number for number in numbers} | {
        '{"a": {"location": 1.10}, "b": "\\" 2.20", "location" : 3.30}': "3.30",
        '{"l\\u006fcation": 1.50}': "1.50",
        '{"location": [1.50, "2.50", {"a1": -3e0}]}': '[1.50,"2.50",{"a1":-3e0}]',
        '{"device": 1, "location": "\\u0041 1.50"}': "A 1.50",
        '{"device": 1, "location": true}': "true",
    }
    expected |= unparseable_cases(
        '{"device": 1, "location": null}', '{"location": 1', '[{"location": 1}]'
    )
    actual = applied(
        spark, lambda text: json_text.parse_metadata(text).location, expected
    )
    assert actual == expected


def test_to_price_handles_arbitrary_exponents(spark, ansi_mode):
    expected = dict.fromkeys(
        ["1e-99999", "0e50", "-0.0E99999999999", "4.9e-3"], Decimal(0)
    )
    expected |= {"5e-3": Decimal("0.01"), "0.00001e00012": Decimal(10**7)}
    expected |= unparseable_cases("1e8", "1e99999", "1e", "1e1d")
    assert applied(spark, conversions.to_price, expected) == expected


def test_metadata_values_are_not_coerced(spark):
    def extract_build_number(text):
        return json_text.get_metadata_value(F.try_parse_json(text), "$.build", "int")

    invalid_ints = ('"7"', "7.0", "7e0", "2147483648", "true", "[7]")
    expected = {'{"build": -7}': -7} | unparseable_cases(
        *(f'{{"build": {value}}}' for value in invalid_ints)
    )
    assert applied(spark, extract_build_number, expected) == expected


def test_utc_functions_ignore_session_time_zone(spark):
    before_epoch = moment(1969, 12, 31, 23, 59, 59, 999999)
    result_df = make_df(spark, [(before_epoch,)], "t timestamp").select(
        utc.utc_date("t").alias("date"),
        utc.utc_week("t").alias("week"),
        utc.utc_hour("t").alias("hour"),
        utc.to_utc_ntz("t").alias("clock"),
        utc.from_utc_ntz(utc.to_utc_ntz("t")).alias("back"),
    )
    time_buckets = (date(1969, 12, 31), date(1969, 12, 29), moment(1969, 12, 31, 23))
    assert collect_tuples(result_df) == [
        (*time_buckets, before_epoch.replace(tzinfo=None), before_epoch)
    ]
