"""Tests for column functions on hand-picked values. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.support import create_df
from tillbook.functions import dates, display, json_values, numbers, text
from tillbook.schemas import INT, MONEY, TEXT, record
from tillbook.sources.json_lines import parse_lines


def check(spark, function, cases: dict, data_type: str = "string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", function(F.col("value"))).collect()) == cases


def test_trim_cell_strips_only_spaces_and_tabs(spark):
    check(
        spark,
        text.trim_cell,
        {" \ta b\t ": "a b", " a ": "a", "\na\xa0": "\na\xa0", None: ""},
    )


def test_is_blank_matches_unicode_whitespace(spark):
    check(
        spark,
        text.is_blank,
        {"": True, "\t\xa0\N{EM SPACE}\n": True, " x ": False, None: None},
    )


def test_is_email_validates_format(spark):
    valid = ["a@b.c", "a.b@c.d.e", "a@..b", "a@b.c.", "é@ü.x"]
    invalid = [
        "a@b",
        "@b.c",
        "a@.b",
        "a@b.",
        "a@b@c.d",
        "a@b.c\n",
        "a\xa0@b.c",
        "a@" + "." * 50_000 + " ",
    ]
    check(
        spark, text.is_email, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_city_is_last_word_of_address(spark):
    check(
        spark,
        text.city_of,
        {"Av 9 Santa Marta": "Marta", "a\tb": "a\tb", "": "Unknown"},
    )


def test_leading_integer(spark):
    parseable = {
        "2.9": 2,
        "3 pcs": 3,
        "+4": 4,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
    }
    check(
        spark,
        numbers.leading_integer,
        parseable | dict.fromkeys(["2147483648", ".5", "", "\u0663"]),
    )


def test_leading_money(spark):
    parseable = {
        "12,50": "12",
        ".5": ".5",
        "5.e2": "500",
        "1.2E+03 net": "1200",
        "1e": "1",
    }
    rounded = {
        "-0.0005": "-0.001",
        "0.00049": "0",
        "1e-999999999999": "0",
        "0e999": "0",
    }
    unparseable = dict.fromkeys(
        ["$5", "", "1e15", "999999999999999.9995", "1e999999999", "NaN"]
    )
    expected = {cell: Decimal(value) for cell, value in (parseable | rounded).items()}
    check(spark, numbers.leading_money, expected | unparseable)


def test_date_and_timestamp_parsing_is_strict(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-09",
        "0000-01-01",
        "2024-02-09\n",
        "2024-02-09T00",
    ]
    check(
        spark,
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )
    valid_timestamps = {
        "2024-05-06T07:08:09.123Z": datetime(2024, 5, 6, 7, 8, 9, 123000)
    }
    invalid_timestamps = [
        "2024-05-06T24:00:00.000Z",
        "2024-05-06T07:08:60.000Z",
        "2024-05-06T07:08:09Z",
        "now",
    ]
    check(
        spark, dates.iso_instant, valid_timestamps | dict.fromkeys(invalid_timestamps)
    )


def test_display_formats(spark):
    amounts = {
        "1234567.495": "$1234567.50",
        "0.125": "$0.13",
        "-8": "$-8.00",
        "-0.004": "$0.00",
    }
    cases = {Decimal(amount): formatted for amount, formatted in amounts.items()} | {
        None: "$0.00"
    }
    check(spark, display.display_money, cases, "decimal(18,3)")
    check(
        spark, display.display_date, {date(2024, 3, 5): "5/3/2024", None: "-"}, "date"
    )


def test_parse_object_requires_exactly_one_json_object(spark):
    invalid_lines = [
        "",
        "[{}]",
        "null",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
        "{}]",
        "{'a':1}",
    ]
    cases = {' {"a":1} ': '{"a":1}'} | dict.fromkeys(invalid_lines)
    check(spark, lambda line: F.to_json(json_values.parse_object(line)), cases)


def test_duplicate_json_key_keeps_last_value(spark):
    parsed_df = parse_lines(create_df(spark, "line_text string", [('{"a":1,"a":2}',)]))
    assert parsed_df.select(F.to_json("document")).first()[0] == '{"a":2}'


def test_json_decoding_does_not_coerce_types(spark):
    def create_decoder(data_type):
        return lambda value: json_values.decode(F.parse_json(value), data_type)

    check(
        spark,
        create_decoder(TEXT),
        {'"5"': "5", '""': ""} | dict.fromkeys(["5", "true", "null", "{}"]),
    )
    invalid_integers = [
        "1.5",
        '"2"',
        "true",
        "2147483648",
        "1.00000000000000000001",
        "1e-30",
        "1e999",
    ]
    check(
        spark,
        create_decoder(INT),
        {"3.0": 3, "1e2": 100, "-2e9": -(2 * 10**9)} | dict.fromkeys(invalid_integers),
    )
    check(
        spark,
        create_decoder(MONEY),
        {"2.0005": Decimal("2.001"), "1e16": None, '"2"': None, "[2]": None},
    )
    nested_cases = {
        '[{"a":"x","b":1},7,{"a":7}]': [("x",), None, (None,)],
        '{"a":"x"}': None,
    }
    check(spark, create_decoder(ArrayType(record(a=TEXT))), nested_cases)
