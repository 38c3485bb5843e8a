"""Test column expressions against hand-computed values and Python's standard library parsers."""

import csv
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from salestrata.functions.clock import hours_between, timestamp_literal
from salestrata.functions.money import mean_cents, to_cents
from salestrata.functions.orders import order_revenue
from salestrata.functions.records import parse_csv_fields
from salestrata.functions.tiers import value_tier
from salestrata.functions.values import cast_columns, parse_as_type
from tests.awkward import INVALID_TIMESTAMP_STRINGS, INF, NAN, format_csv_line
from tests.comparing import assert_same_rows

PARSEABLE_VALUES = {
    "bigint": {"+007": 7, " -2.7 ": -2, "9007199254740993.9": 2**53 + 1, "-0.5": 0},
    "int": {"2147483647": 2**31 - 1, "-2147483648.9": -(2**31)},
    "double": {" 7.25 ": 7.25, "1E+2": 100.0, "-.5": -0.5, "5.": 5.0, "nAn": NAN},
    "timestamp_ntz": {
        "2026-07-03": datetime(2026, 7, 3),
        " 2026-03-08 02:30:00 ": datetime(2026, 3, 8, 2, 30),
        "2026-07-03T10:00:00.25Z": datetime(2026, 7, 3, 10, 0, 0, 250000),
        "2026-07-03T00:10:00+05:45": datetime(2026, 7, 2, 18, 25),
        "2026-07-03 23:50:00-00:30": datetime(2026, 7, 4, 0, 20),
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2026-07-03T23:50:00-08:00": date(2026, 7, 3),
    },
}
UNPARSEABLE_VALUES = {
    "bigint": ["1e2", "2.", ".5", "ORD-1", "\t4", "٣", "1\n", "9223372036854775808"],
    "int": ["3000000000", "two"],
    "double": ["$5", "1,299.00", "5d", "inf", "1e999", "-NaN", "0x1p3", "."],
    "timestamp_ntz": INVALID_TIMESTAMP_STRINGS,
    "date": [*INVALID_TIMESTAMP_STRINGS, "2026-02-29", "0000-01-01"],
}


def assert_expression_results(spark, expression, dtype, expected):
    input_df = spark.createDataFrame([(value,) for value in expected], f"x {dtype}")
    assert_same_rows(input_df.select("x", expression(col("x"))), expected.items())


def round_half_away_from_zero(number):
    return int(number.to_integral_value(ROUND_HALF_UP))


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", PARSEABLE_VALUES)
def test_parse_as_type_is_strict(spark, configure, kind, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    expected = PARSEABLE_VALUES[kind] | dict.fromkeys(
        [None, "", "  ", *UNPARSEABLE_VALUES[kind]]
    )
    assert_expression_results(
        spark, lambda text: parse_as_type(text, kind), "string", expected
    )


def test_cast_columns_casts_only_specified_columns(spark):
    df = spark.sql(
        "SELECT 7 AS id, 3000000000 AS big, timestamp'2026-07-03 10:00:00Z' AS at, ' a ' AS note"
    )
    typed_df = cast_columns(df, {"id": "bigint", "big": "int", "at": "timestamp_ntz"})
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "int",
        "timestamp_ntz",
        "string",
    ]
    assert_same_rows(typed_df, [(7, None, datetime(2026, 7, 3, 10), " a ")])


def test_revenue_is_quantity_times_price(spark):
    df = spark.createDataFrame(
        [(2, 10.0), (3, 5.0), (None, 1.0)], ["quantity", "unit_price"]
    )
    assert_same_rows(df.select(order_revenue()), [(20.0,), (15.0,), (None,)])


def test_to_cents_matches_decimal_arithmetic(spark):
    randint = random.Random(0).randint
    amounts = [1.005, -1.005, 0.125, 2.675, 1e17, -9.5e29]
    amounts += [
        randint(-(10**digits), 10**digits) / 1000
        for digits in (9, 15)
        for _ in range(3000)
    ]
    expected = {
        amount: round_half_away_from_zero(Decimal(str(amount)) * 100)
        for amount in amounts
    }
    assert_expression_results(
        spark, to_cents, "double", expected | dict.fromkeys([None, NAN, INF, -INF])
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_to_cents_raises_on_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="too large to be added"):
        spark.range(1, 2).select(to_cents(col("id") * 1e300)).collect()


def test_mean_cents_is_exact_for_large_counts(spark):
    cases = [(1, 2), (-1, 2), (2, 3), (-4, 3), (5 * 10**11 - 1, 10**12), (2**63 - 1, 2)]
    expected = {(t, n): round_half_away_from_zero(Decimal(t) / n) for t, n in cases} | {
        (None, 0): None
    }
    assert_expression_results(
        spark, lambda x: mean_cents(x.t, x.n), "struct<t long, n long>", expected
    )


def test_tier_lower_bounds_are_inclusive(spark):
    expected = {
        **dict.fromkeys([None, -1.0, 499.99], "Bronze"),
        **dict.fromkeys([500.0, 1999.99], "Silver"),
        **dict.fromkeys([2000.0, 4999.99], "Gold"),
        5000.0: "Platinum",
    }
    assert_expression_results(spark, value_tier, "double", expected)


def test_hours_between_ignores_daylight_saving(spark):
    start = timestamp_literal(datetime(2026, 3, 8, 2, 30))
    end = timestamp_literal(
        datetime(2026, 3, 8, 6, tzinfo=timezone(timedelta(hours=2)))
    )
    assert spark.range(1).select(hours_between(start, end)).first()[0] == 1.5


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text(' ,"\\aé\U0001f600'), min_size=1), min_size=20))
def test_parse_csv_fields_round_trips_quoted_fields(spark, records):
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    rows = [
        (format_csv_line(fields, mode), fields)
        for fields in records
        for mode in quoting_modes
    ]
    df = spark.createDataFrame(rows, "line string, fields array<string>")
    assert df.filter(parse_csv_fields(col("line")) != col("fields")).collect() == []


def test_parse_csv_fields_handles_many_escaped_quotes(spark):
    field = 'a"' * 50_000
    df = spark.createDataFrame([(format_csv_line([field, "b"]),)], "line string")
    assert df.select(parse_csv_fields(col("line"))).first()[0] == [field, "b"]
