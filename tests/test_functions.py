"""Edge-case tests for column expressions."""

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from rxmart.functions import text
from rxmart.functions.measures import (
    cast_measure,
    percent_of,
    sum_dollars,
    sum_units,
    ticks_sql,
)
from rxmart.functions.periods import quarter_label, utc_date
from tests.support import create_df, collect_rows


def assert_function_outputs(spark, function, dtype, expected: dict):
    df = create_df(spark, f"value {dtype}", *[(value,) for value in expected])
    assert dict(collect_rows(df, "value", function("value"))) == expected


@pytest.mark.parametrize(
    ("function", "dtype", "expected"),
    [
        (
            text.clean_text,
            "string",
            {" aB ": "aB", "  ": "", "a\t": "a\t", "a\xa0": "a\xa0"},
        ),
        (text.clean_code, "string", {" mk1 ": "MK1", "crème": "CRÈME", None: None}),
        (
            text.clean_name,
            "string",
            {"o'BRAVE-lund  jr ": "O'brave-lund  Jr", "îLE": "Île"},
        ),
        (text.clean_id, "string", {" 007a ": "007a"}),
        (text.clean_id, "bigint", {5_000_000_000: "5000000000"}),
        (
            text.clean_number_id,
            "string",
            {" 007": "7", "00": "0", "007a": "007a", "Pk-01": "Pk-01"},
        ),
        (text.clean_zip, "int", {2134: "02134", 21341234: "21341", None: None}),
        (
            text.clean_zip,
            "string",
            {"02134-1234": "02134", " ": "00000", "n/a": "00n/a"},
        ),
        (text.sentinel_to_null, "string", {"-": None, " -": " -", "": ""}),
        (
            quarter_label,
            "int",
            {0: None, 1: "Q1", 3: "Q1", 4: "Q2", 12: "Q4", 13: None},
        ),
    ],
)
def test_cleaning(spark, function, dtype, expected):
    assert_function_outputs(spark, function, dtype, expected)


def test_quoting_escapes_special_characters(spark):
    raw_text = "it's a \\ `name`.x"
    result = spark.range(1).selectExpr(
        f"{text.quote_text(raw_text)} AS {text.quote_name(raw_text)}"
    )
    assert result.first().asDict() == {raw_text: raw_text}


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        datetime(2023, 3, 1, 23, 59, 59, 999999, timezone.utc): date(2023, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc): date(1969, 12, 31),
    }
    assert_function_outputs(spark, utc_date, "timestamp", expected)


def test_cast_measure_truncates_toward_zero_and_rejects_invalid_values_unless_lenient(
    spark,
):
    assert_function_outputs(
        spark, lambda value: cast_measure(value, "int"), "double", {2.7: 2, -2.7: -2}
    )
    assert_function_outputs(
        spark,
        lambda value: cast_measure(value, "int", True),
        "string",
        {"n/a": None, "7": 7},
    )
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        create_df(spark, "value double", (3e9,)).select(
            cast_measure("value", "int")
        ).collect()


def test_percentages_are_rounded_from_doubles(spark):
    df = create_df(
        spark,
        "part int, total int",
        (23, 160),
        (201, 20000),
        (1, 0),
        (None, 5),
        (-1, 8),
    )
    percentages = collect_rows(df, percent_of("part", "total"))
    assert percentages == [(14.37,), (1.01,), (None,), (None,), (-12.5,)]


def test_ticks_match_decimal_rounding(spark):
    rng = random.Random(0)
    amounts = [
        rng.randint(-(10**digits), 10**digits) / 10**scale
        for digits, scale, _ in product(range(1, 12), range(1, 8), range(30))
    ]
    tick = Decimal("0.0001")
    expected = {
        x: int(Decimal(repr(x)).quantize(tick, ROUND_HALF_UP) / tick) for x in amounts
    }
    assert_function_outputs(
        spark, lambda value: expr(ticks_sql(value)), "double", expected
    )


def test_sums_skip_nulls_and_do_not_overflow(spark):
    rows = [("cents", 0.1, 0.2, 1, None), ("cents", None, -0.3, None, None)]
    rows += [("huge", 4e14, 4e14, 2**31 - 1, 2**31 - 1)] * 4 + [
        ("none", None, None, None, None)
    ]
    df = create_df(spark, "name string, a double, b double, m int, n int", *rows)
    totals = df.groupBy("name").agg(sum_dollars("a", "b"), sum_units("m", "n"))
    assert collect_rows(totals.orderBy("name")) == [
        ("cents", 0, 1),
        ("huge", 32 * 10**14, 8 * (2**31 - 1)),
        ("none", None, None),
    ]


def test_sum_dollars_is_exact_for_large_amounts(spark):
    cases = {
        (1e15, 0.0001): "1000000000000000.0001",
        (8e13,) * 12: "960000000000000",
        (12345678901234.57, -12345678901234.0): "0.57",
        (-12345678901234.57, 0.00005): "-12345678901234.5699",
    }
    month_columns = [f"m{month}" for month in range(12)]
    rows = [
        (total, *amounts, *[None] * (12 - len(amounts)))
        for amounts, total in cases.items()
    ]
    wide_df = create_df(
        spark,
        ", ".join(["total string", *[f"{m} double" for m in month_columns]]),
        *rows,
    )
    long_df = wide_df.unpivot("total", month_columns, "month", "amount")
    for df, columns in ((wide_df, month_columns), (long_df, ["amount"])):
        sums = dict(collect_rows(df.groupBy("total").agg(sum_dollars(*columns))))
        assert sums == {total: Decimal(total) for total in cases.values()}
