"""Entry points that build the exhibits and their intermediate tables from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright import codes
from ratewright.functions.amounts import from_units, publish
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
)
from ratewright.operators.calendar import quarter_calendar
from ratewright.operators.joins import repeat_rows, salted_join
from ratewright.operators.reshape import pivot_categories
from ratewright.operators.sizing import reduce_by_key
from ratewright.plans import attributes
from ratewright.plans.book import VEHICLE_KEYS, Book
from ratewright.plans.quarterly import slice_by_quarter
from ratewright.sources.schemas import COVERAGE_TABLE, VEHICLE_TABLE
from ratewright.study import STUDY, Study


def exhibit1(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Build Exhibit 1: exposure, earned and on-level premium, and rating attributes per coverage period.

    Most terms have one row; adding or replacing a vehicle mid-term creates another. The claim
    columns are null here and are populated by `exhibit1_with_claims`.
    """
    return Book(spark, folder, study).exhibit1


def exhibit2(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Build Exhibit 2: exposure, premium, loss and claim counts for each coverage per term and accident quarter.

    Includes the term's rating attributes and all measures needed to compute frequencies and loss ratios.
    """
    return Book(spark, folder, study).exhibit2


def vehicle_base(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return active and expired vehicle rows with valid coverage dates that meet the study's expiry cutoff."""
    return Book(spark, folder, study).scoped


def full_term_premium(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return full-term premium per vehicle, by coverage bucket and in total."""
    return publish(Book(spark, folder, study).full_term)


def bi_limit(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return the bodily injury limit for each vehicle in the coverage table, or null if it has none."""
    return attributes.get_max_bi_limit(Book(spark, folder, study).table(COVERAGE_TABLE))


def onlevel_long(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Union the on-level premium tables and sum premium per vehicle and source table tag."""
    onlevel_rows = Book(spark, folder, study).onlevel_rows
    sum_exprs = aliased_columns(apply_template("sum({})", ["cents_ol_prmm"]))
    return publish(
        reduce_by_key(
            onlevel_rows,
            "veh_unit_pk",
            lambda df: df.groupBy("veh_unit_pk", "cvg").agg(*sum_exprs),
        )
    )


def onlevel_premium(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return on-level premium per vehicle by coverage, with the residual of the total in `olep_other`."""
    return publish(Book(spark, folder, study).onlevel)


def policy_premium(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return each vehicle's premiums and earned car-years as of the valuation date."""
    return Book(spark, folder, study).policy_premium


def limit_recodes(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return the current limit, prior limit and driving experience bands for all vehicle rows."""
    book = Book(spark, folder, study)
    banded = attributes.with_bi_limit(
        attributes.with_vehicle_classes(book.table(VEHICLE_TABLE)), book.limits
    )
    return banded.select("veh_unit_pk", "pri_tenure", "bi_lmt", "pri_bi", "max_exp")


def policy_attributes(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return vehicle rows with their rating classes, repeated per sales-source row to match the exhibits."""
    return Book(spark, folder, study).policy_attributes


def policy_windows(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return each counted vehicle row with its term's vehicle count, territory and first-term flag.

    Uses aggregates and joins because window functions would send an entire fleet to a single task.
    """
    book = Book(spark, folder, study)
    vehicles = attributes.with_sales_attributes(book.earning, book.sales).select(
        *VEHICLE_KEYS, "copies"
    )
    for key, aggregates in (
        ("pol_pk", book.terms("ppa_cnt", "terr")),
        ("pol_num", attributes.get_anchor_terms(book.earning)),
    ):
        vehicles = salted_join(
            vehicles,
            aggregates,
            [key],
            "left",
            spread=["veh_unit_pk"],
            census=book.earning,
            null_safe=True,
        )
    flagged = vehicles.selectExpr(
        "*", *aliased_sql(is_expcat_anchor="if(pol_pk = anchor_pol_pk, 1, 0)")
    ).drop("anchor_pol_pk")
    return repeat_rows(flagged, "copies", ["veh_unit_pk"])


def claims_base(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return the in-scope reserve records, each mapped to an analysis coverage."""
    columns = (
        "pol_num",
        "clm_num",
        "acc_mo",
        "loss_dt",
        "rsv_stat",
        "loss_paid",
        "reserve_change",
        "recovery",
        "cvg",
    )
    return Book(spark, folder, study).records.select(*columns)


def claim_features(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return one row per claim and coverage with incurred loss, paid loss and a closed-without-payment flag.

    `close_cnt` counts every record regardless of status, for consistency with the published exhibits.
    """
    return Book(spark, folder, study).features


def claim_attach(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Join each claim feature to every coverage period in force on its loss date and add its accident quarter."""
    return Book(spark, folder, study).claim_attach


def accqtr_claims(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return reported and with-payment claim counts and losses per term, coverage and accident quarter."""
    return Book(spark, folder, study).term_claims


def quarter_slices(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Split each counted vehicle row by calendar quarter and compute the exposure of each slice."""
    return Book(spark, folder, study).quarter_slices


def exposure_by_quarter(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return the full quarter calendar with exposure and slice, vehicle and term counts per quarter."""
    book = Book(spark, folder, study)
    periods = (
        attributes.with_sales_attributes(book.earning, book.sales)
        .groupBy("pol_pk", "pol_state_eff_dt", "end_dt", "year_days")
        .agg(*aliased_columns(slices="sum(copies)", vehicles="count(*)"))
        .repartition("pol_pk")
    )
    # Vehicle counts are additive because each vehicle has one period. Distinct terms are counted
    # after aggregating to one row per term and quarter.
    count_exprs = apply_template("sum({})", ["slices", "vehicles"])
    quarters = (
        slice_by_quarter(periods, study)
        .groupBy("pol_pk", "yyyyqt")
        .agg(*aliased_columns(count_exprs, ticks_ee="sum(ticks_ee * slices)"))
        .groupBy("yyyyqt")
        .agg(
            *aliased_columns(
                count_exprs, terms="count(pol_pk)", ticks_ee="sum(ticks_ee)"
            )
        )
    )
    calendar = quarter_calendar(spark, *study.calendar_span)
    measure_exprs = aliased_sql(
        apply_template("coalesce({}, 0)", [*count_exprs, "terms"]),
        ee=from_units("coalesce(ticks_ee, 0)", 4),
    )
    return calendar.join(quarters, "yyyyqt", "left").selectExpr(
        *calendar.columns, *measure_exprs
    )


def accqtr_premium(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return exposure, earned premium and on-level premium per policy term, quarter and coverage."""
    return Book(spark, folder, study).accqtr_premium


def accqtr_combined(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return premium and exposure joined with claims per term, accident quarter and coverage."""
    return Book(spark, folder, study).accqtr_combined


def pivot_wide(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Pivot to one row per claim with the maximum incurred and paid loss for each coverage except OTHER."""
    coverages = [coverage for coverage in study.coverages if coverage != codes.OTHER]
    features = Book(spark, folder, study).features
    return pivot_categories(
        features, ["pol_num", "clm_num"], ["inc_loss", "paid_loss"], coverages
    )
