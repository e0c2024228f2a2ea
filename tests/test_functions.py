"""Tests for column expression helpers."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ratewright.functions import amounts, dates
from ratewright.functions.expressions import (
    aliased_columns,
    literal,
    aliased_sql,
    is_in,
    ratio,
    recode,
)
from tests.comparing import make_dataframe


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (literal("O'Neil \\ Sons"), "O'Neil \\ Sons"),
        (literal(date(2020, 2, 29)), date(2020, 2, 29)),
        (literal(1e-7), 1e-7),
        (is_in("'a'", []), False),
        (recode("'b '", {"B": ["b"]}, "'other'"), "other"),
        (ratio("1", "0"), None),
        (dates.accident_quarter("201903"), 201901),
        (dates.accident_quarter("201904"), 201902),
        (dates.accident_quarter("202000"), 202001),
        (dates.accident_quarter("202013"), 202005),
        (dates.accident_quarter("20200304"), 202002),
        (dates.year_length("DATE '2020-02-29'"), 365),
        (dates.year_length("DATE '2019-02-28'"), 365),
        (dates.year_length("DATE '2019-03-01'"), 366),
        (
            dates.quarter_start(dates.index_of_quarter("202104") + " + 1"),
            date(2022, 1, 1),
        ),
        (amounts.annualize("10055", "7"), 12 / 7 * 100.55),
        (amounts.annualize("10055", "0"), 0.0),
        (amounts.annualize("10055", "int(NULL)"), 0.0),
        (amounts.source_cents("-9999999999.99"), -999_999_999_999),
        (
            amounts.from_units("-999999999999999999L", 2),
            Decimal("-9999999999999999.99"),
        ),
    ],
)
def test_expression(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0] == expected


@pytest.mark.parametrize("places", [4, 5])
def test_integer_exposure_matches_decimal_division(spark, places):
    exposure_exprs = {
        f"year{length}": amounts.exposure_units("int(id)", str(length), places)
        for length in (365, 366)
    }
    for days, *units in (
        spark.range(3000).selectExpr("id", *aliased_sql(exposure_exprs)).collect()
    ):
        assert units == [
            (Decimal(days * 10**places) / length).quantize(1, ROUND_HALF_UP)
            for length in (365, 366)
        ]


def test_source_cents_is_exact_across_money_type_range(spark):
    cents_df = spark.range(-(10**12) + 1, 10**12, 9_999_991)
    assert cents_df.filter(
        f"{amounts.source_cents(amounts.from_units('id', 2, 12))} != id"
    ).isEmpty()


def test_sum_of_products_is_exact_beyond_64_bits(spark):
    rows = [
        (8_765_432_109_876_543_21, 2521),
        (-1_234_567, 27),
        (999_999, 2493),
        (None, 5),
        (7, None),
    ]
    total_df = make_dataframe(spark, "cents bigint, ticks bigint", rows).agg(
        *aliased_columns(amounts.sum_of_products("x", "cents", "ticks"))
    )
    assert (
        amounts.publish(total_df).first().x
        == Decimal(sum(a * b for a, b in rows[:3])) / 10**6
    )


def test_publish_reverses_convert_money_to_cents(spark):
    df = make_dataframe(
        spark,
        "key int, x decimal(18,2)",
        [(1, Decimal("-0.01")), (2, None), (3, Decimal(0))],
    )
    round_trip_df = amounts.publish(amounts.convert_money_to_cents(df))
    assert round_trip_df.dtypes == df.dtypes and round_trip_df.collect() == df.collect()
