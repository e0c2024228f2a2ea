"""Loss development, ultimate loss estimates and rate indications.

A triangle has one cell per coverage, accident quarter and development lag, regardless of claim volume.
Every step after the initial aggregation operates on those cells.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewright.functions.amounts import (
    INCURRED,
    PAID,
    money_sum,
    publish,
    source_cents,
)
from ratewright.functions.dates import index_of_quarter, quarter_id, quarter_index
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    aliased_sql,
    ratio,
)
from ratewright.operators.reshape import union_all
from ratewright.plans.book import Book
from ratewright.plans.claims import IS_MAPPED, NOT_VOID
from ratewright.plans.quarterly import (
    ONLEVEL_MEASURES,
    unpivot_by_coverage,
    compute_earned_by_quarter,
)
from ratewright.sources.schemas import CLAIMS_TABLE
from ratewright.study import STUDY, Study


def build_triangle(records: DataFrame, study: Study) -> DataFrame:
    """Return cumulative paid loss, incurred loss and reported claims per coverage, accident quarter and `dev_lag`."""
    last_month = study.last_day.year * 100 + study.last_day.month
    is_valid = (
        f"{IS_MAPPED} AND acc_mo <= {last_month} AND acc_mo % 100 BETWEEN 1 AND 12"
    )
    amounts = {
        "cents_paid": source_cents(PAID),
        "cents_incurred": source_cents(INCURRED),
    }
    transactions = (
        records.filter(f"{is_valid} AND trans_ts < {literal(study.end)}")
        .selectExpr(
            "*",
            *aliased_sql(
                amounts, origin="int(acc_mo div 100 * 4 + (acc_mo % 100 - 1) div 3)"
            ),
        )
        .selectExpr(
            "*",
            *aliased_sql(
                lag=f"greatest({quarter_index('date(trans_ts)')} - origin, 0)"
            ),
        )
    )
    report_lags = (
        transactions.filter("clm_num IS NOT NULL")
        .groupBy("cvg", "origin", "clm_num")
        .agg(*aliased_columns(lag="min(lag)"))
    )
    increments = [
        transactions.select("cvg", "origin", "lag", *amounts),
        report_lags.selectExpr("cvg", "origin", "lag", *aliased_sql(claims="1")),
    ]
    measures = [*amounts, "claims"]
    cumulative = (
        union_all(increments)
        .groupBy("cvg", "origin", "lag")
        .agg(*aliased_columns(apply_template("sum({})", measures)))
        .selectExpr(
            "*",
            *aliased_sql(
                dev_lag=f"explode(sequence(0, {study.quarter_indexes[-1]} - origin))"
            ),
        )
        .groupBy("cvg", *aliased_columns(yyyyqt=quarter_id("origin")), "dev_lag")
        .agg(
            *aliased_columns(
                apply_template("coalesce(sum(if(lag <= dev_lag, {}, 0)), 0)", measures)
            )
        )
    )
    return publish(cumulative)


def develop_to_ultimate(triangle: DataFrame) -> DataFrame:
    """Develop incurred loss to ultimate using the volume-weighted chain ladder, with no tail factor.

    A link ratio defaults to 1 unless its numerator and denominator are both positive.
    """
    origin_window = "OVER (PARTITION BY cvg, yyyyqt ORDER BY dev_lag)"
    lag_window = "OVER (PARTITION BY cvg, dev_lag)"
    remaining_lags_window = Window.partitionBy("cvg").orderBy(F.desc("dev_lag"))
    return (
        triangle.repartition("cvg")
        .selectExpr("*", *aliased_sql(next_incurred=f"lead(incurred) {origin_window}"))
        .selectExpr(
            "*",
            *aliased_sql(
                earlier=f"sum(if(next_incurred IS NULL, NULL, incurred)) {lag_window}",
                later=f"sum(next_incurred) {lag_window}",
                is_oldest=f"yyyyqt = min(yyyyqt) {lag_window}",
            ),
        )
        # Set the link ratio on only one row per lag, so the cumulative product includes it once.
        .selectExpr(
            "*",
            *aliased_sql(
                link=f"if(is_oldest AND earlier > 0 AND later > 0, {ratio('later', 'earlier')}, 1D)"
            ),
        )
        .withColumn("to_ultimate", F.product("link").over(remaining_lags_window))
        .filter("next_incurred IS NULL")
        .selectExpr("cvg", "yyyyqt", "dev_lag AS latest_lag", "incurred", "to_ultimate")
        .selectExpr("*", *aliased_sql(ultimate_loss="incurred * to_ultimate"))
    )


def quarterly_totals_with_development(book: Book) -> DataFrame:
    """Return incurred-basis quarterly totals with `to_ultimate`, which is 1 for rows missing from the triangle."""
    book = book.variant(replace(book.study, loss_basis="incurred"))
    factors = develop_to_ultimate(build_triangle(book.records, book.study)).select(
        "cvg", "yyyyqt", "to_ultimate"
    )
    return book.quarter_totals.join(factors, ["cvg", "yyyyqt"], "left").fillna(
        {"to_ultimate": 1.0}
    )


def loss_triangle(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Build development triangles of paid loss, incurred loss and reported claims, by transaction quarter."""
    return build_triangle(Book(spark, folder, study).records, study)


def chain_ladder_ultimates(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Develop each accident quarter's incurred loss to ultimate using the chain ladder method."""
    return develop_to_ultimate(loss_triangle(spark, folder, study))


def cape_cod_ultimates(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Estimate Cape Cod ultimate loss: reported loss plus the unreported loss implied by on-level premium.

    The expected loss ratio is the coverage's loss divided by its used-up premium. Immature quarters
    rely on that ratio instead of extrapolating from a few claims, as the chain ladder does.
    Reported loss is the triangle's latest diagonal, so it is consistent with the development factors.
    """
    book = Book(spark, folder, study)
    reported = develop_to_ultimate(build_triangle(book.records, study))
    premium = unpivot_by_coverage(
        compute_earned_by_quarter(book.weighted, [], study),
        ["yyyyqt"],
        ONLEVEL_MEASURES,
        study,
    )
    coverage_window = "OVER (PARTITION BY cvg)"
    expected_loss_ratio = ratio(
        f"sum(loss) {coverage_window}", f"sum(olep / to_ultimate) {coverage_window}"
    )
    return (
        premium.join(reported, ["cvg", "yyyyqt"], "full")
        .selectExpr(
            "cvg", "yyyyqt", "olep", "coalesce(incurred, 0) AS loss", "to_ultimate"
        )
        .fillna({"to_ultimate": 1.0})
        .selectExpr("*", *aliased_sql(expected_loss_ratio=expected_loss_ratio))
        .selectExpr(
            "*",
            *aliased_sql(
                unreported_loss="coalesce(olep * expected_loss_ratio * (1 - 1 / to_ultimate), 0)"
            ),
        )
        .selectExpr("*", *aliased_sql(ultimate_loss="loss + unreported_loss"))
    )


def rate_indication(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    annual_trend: float = 1.05,
    target_quarter: int = 202603,
    permissible_loss_ratio: float = 0.70,
) -> DataFrame:
    """Compute the rate change factor each coverage needs to reach the permissible loss ratio.

    Losses are developed to ultimate, trended to the target quarter and divided by on-level premium.
    """
    ultimate = "loss * to_ultimate"
    trend_years = (
        f"({index_of_quarter(str(target_quarter))} - {index_of_quarter('yyyyqt')}) / 4"
    )
    return (
        quarterly_totals_with_development(Book(spark, folder, study))
        .groupBy("cvg")
        .agg(
            *aliased_columns(
                olep="CAST(coalesce(sum(olep), 0) AS DECIMAL(28, 6))",
                loss=money_sum("loss"),
                ultimate_loss=f"sum({ultimate})",
                trended_loss=f"sum({ultimate} * pow({literal(annual_trend)}, {trend_years}))",
            )
        )
        .selectExpr(
            "*",
            *aliased_sql(
                projected_loss_ratio=ratio("trended_loss", "if(olep > 0, olep, NULL)")
            ),
        )
        .selectExpr(
            "*",
            *aliased_sql(
                indicated_factor=f"projected_loss_ratio / {literal(permissible_loss_ratio)}"
            ),
        )
    )


def open_reserves_by_quarter(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return the non-zero outstanding reserves per claim and quarter end, across all products.

    Transactions are pre-aggregated by claim and quarter, which limits each claim to one row per quarter.
    """
    quarters = study.quarter_indexes
    amounts = {
        "cents_open_reserve": source_cents("coalesce(reserve_change, 0)"),
        "cents_paid_to_date": source_cents(PAID),
    }
    claim_window = "OVER (PARTITION BY clm_num ORDER BY booked)"
    balances = (
        Book(spark, folder, study)
        .table(CLAIMS_TABLE)
        .filter(
            f"{NOT_VOID} AND clm_num IS NOT NULL AND trans_ts < {literal(study.end)}"
        )
        .selectExpr("clm_num", *aliased_sql(amounts, day="date(trans_ts)"))
        .groupBy(
            "clm_num",
            *aliased_columns(booked=f"greatest({quarter_index('day')}, {quarters[0]})"),
        )
        .agg(
            *aliased_columns(
                apply_template("sum({})", amounts), last_booking_dt="max(day)"
            )
        )
        .selectExpr(
            "clm_num",
            "booked",
            "last_booking_dt",
            *aliased_sql(
                apply_template("sum({}) " + claim_window, amounts),
                holds_to=f"lead(booked - 1, 1, {quarters[-1]}) {claim_window}",
            ),
        )
        .filter("cents_open_reserve != 0")
        .selectExpr("*", *aliased_sql(quarter="explode(sequence(booked, holds_to))"))
    )
    return publish(
        balances.selectExpr(
            "clm_num",
            *aliased_sql(yyyyqt=quarter_id("quarter")),
            *amounts,
            "last_booking_dt",
        )
    )
