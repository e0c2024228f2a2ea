"""Exhibit variants with different parameters, a different grain, or fixes for known defects."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.amounts import money_sum, publish
from ratewright.functions.expressions import aliased_columns, literal, aliased_sql
from ratewright.operators.joins import join_aggregate
from ratewright.plans import attributes, claims, exhibits, quarterly
from ratewright.plans.book import Book
from ratewright.plans.vehicles import PERIOD_KEYS
from ratewright.study import STUDY, Study

PAID_STUDY = Study(
    valuation_date=date(2024, 5, 15), first_quarter=202103, loss_basis="paid"
)
RENTAL_STUDY = STUDY.with_coverage("RENTAL", ["RENTAL"])


def exhibit_paid_rerun(
    spark: SparkSession, folder: str, study: Study = PAID_STUDY
) -> DataFrame:
    """Compute Exhibit 2 measures on a paid loss basis, with a later first quarter and earlier valuation date."""
    book = Book(spark, folder, study)
    return join_aggregate(
        book.exhibit2_figures, book.terms("end_dt", "ppa_cnt"), "pol_pk"
    )


def exhibit_added_coverage(
    spark: SparkSession, folder: str, study: Study = RENTAL_STUDY
) -> DataFrame:
    """Return quarterly totals per coverage, with rental coverage reported separately from OTHER."""
    totals = Book(spark, folder, study.without_onlevel()).quarter_totals
    return totals.select("yyyyqt", "cvg", "ee", "ep", "rpt_cnt", "loss")


def exhibit_by_vehicle_class(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    classes: Sequence[str] = ("singlemulticar", "bi_lmt", "terrty_cd"),
) -> DataFrame:
    """Aggregate experience by term, quarter and vehicle-level rating classes.

    Claims have no vehicle key, so each term's loss is allocated by vehicle-days, preserving the total.
    """
    book = Book(spark, folder, study.without_onlevel())
    periods = (
        attributes.with_bi_limit(
            attributes.with_vehicle_classes(book.weighted), book.limits
        )
        .groupBy("pol_pk", *classes, "pol_state_eff_dt", "end_dt", "year_days")
        .agg(*aliased_columns(copies="sum(copies)", annual="sum(annual_total)"))
    )
    sum_exprs = {
        "vehicle_days": "sum(days * copies)",
        "ticks_ee": "sum(ticks_ee * copies)",
        "ep": "sum(annual * (ticks_ee / 1E4))",
    }
    cells = (
        quarterly.slice_by_quarter(periods, study)
        .groupBy("pol_pk", "yyyyqt", *classes)
        .agg(*aliased_columns(sum_exprs))
    )
    losses = book.term_claims.groupBy("pol_pk", "yyyyqt").agg(
        *aliased_columns(term_loss=f"double(sum({study.loss_basis}))")
    )
    allocation_ratio = (
        "vehicle_days / sum(vehicle_days) OVER (PARTITION BY pol_pk, yyyyqt)"
    )
    joined = join_aggregate(cells, losses, "pol_pk", "yyyyqt")
    return publish(
        joined.selectExpr(
            *cells.columns,
            *aliased_sql(loss=f"coalesce(term_loss, 0) * ({allocation_ratio})"),
        )
    )


def exhibit1_with_claims(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return Exhibit 1 keys and exposures with the claim columns populated for each coverage period."""
    book = Book(spark, folder, study.without_onlevel())
    period_columns = (*PERIOD_KEYS, *exhibits.EXPOSED_VEHICLES)
    periods = exhibits.compute_earned_by_period(
        exhibits.aggregate_by_period(book.weighted, book.study), book.study
    ).select(*period_columns)

    daily_aggs, period_aggs = {}, {}
    for measure, source_column in {
        "rpt_cnt": "rpt_cnt",
        "rptxcwop": "rptxcwop",
        "loss": study.loss_basis,
    }.items():
        for scope in exhibits.CLAIM_SCOPES:
            column = f"{measure}_{scope}"
            condition = "true" if scope == "pol" else f"cvg = {literal(scope.upper())}"
            daily_aggs[column] = f"sum({source_column}) FILTER (WHERE {condition})"
            period_aggs[column] = (
                money_sum(column)
                if measure == "loss"
                else f"coalesce(sum({column}), 0)"
            )

    daily_claims = (
        claims.compute_feature_measures(book.features)
        .groupBy("pol_num", "loss_dt")
        .agg(*aliased_columns(daily_aggs))
    )
    return (
        claims.join_claims_to_periods(daily_claims, periods, study, how="right")
        .groupBy(*period_columns)
        .agg(*aliased_columns(period_aggs))
    )


def aggregate_features_by_status(records: DataFrame) -> DataFrame:
    """Aggregate reserve records into claim features, treating a feature as closed only if all its records are."""
    features = claims.aggregate_features(records, closed="count_if(rsv_stat = 'CLOSE')")
    flag_exprs = aliased_sql(
        close_cnt="closed",
        cwop_cnt="if(closed = feature_cnt, cwop_cnt, 0)",
        legacy_cwop_cnt="cwop_cnt",
    )
    return features.selectExpr("* EXCEPT (closed, close_cnt, cwop_cnt)", *flag_exprs)


def claim_features_true_close(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return claim features with a status-based closed-without-payment flag and the exhibits' legacy flag."""
    return aggregate_features_by_status(Book(spark, folder, study).records).drop(
        "inc_loss", "rpt_cnt"
    )


def exhibit2_corrected(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Build Exhibit 2 without the three defects that the published version retains for comparability.

    Each vehicle is counted once regardless of its number of sales rows, each claim is assigned to
    a single term, and open features are not flagged as closed without payment.
    """
    book = Book(spark, folder, study)
    book.sales = book.sales.withColumn("copies", F.lit(1))
    measures = claims.compute_feature_measures(
        aggregate_features_by_status(book.records)
    )
    book.term_claims = claims.roll_up_to_terms(measures, book.periods, study, once=True)
    return book.exhibit2
