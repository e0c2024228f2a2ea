"""Premium reconciliation from coverage rows to Exhibit 2, and estimates of missing on-level premium."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import publish, source_cents
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
    ratio,
)
from ratewright.operators.joins import join_aggregate
from ratewright.operators.reshape import sum_by_bucket, union_all, wide_column_names
from ratewright.plans.book import Book
from ratewright.plans.premium import (
    IS_IN_TOTAL_PREMIUM,
    IS_PREMIUM_BEARING,
    period_sum_exprs,
)
from ratewright.plans.quarterly import (
    coverage_total_expr,
    unpivot_by_coverage,
    slice_by_quarter,
)
from ratewright.plans.vehicles import is_earning
from ratewright.sources.schemas import COVERAGE_TABLE, VEHICLE_TABLE
from ratewright.sources.scratch import materialize
from ratewright.study import STUDY, Study

# Vehicles with the same values in these columns earn the same exposure in every quarter.
EARNING_PERIOD = ("pol_state_eff_dt", "end_dt", "year_days")
GAP_MEASURES = ("rerated_ep", "gap_ep", "gap_vehicles")


def premium_reconciliation(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Reconcile the raw coverage rows to Exhibit 2's earned premium, by company and term year.

    In every row, charged = not_bearing + excluded + no_vehicle + out_of_scope + bad_term + earnable,
    and earnable - not_earned + repeated + rounding = in_exhibit. `repeated` comes from vehicles with
    multiple sales rows, and `rounding` from rounding the OTHER coverage to whole dollars.
    """
    book = Book(spark, folder, study.without_onlevel())
    group_keys = {"co_cd": "co_cd", "term_year": "year(cur_term_eff_dt)"}
    stage_filters = {
        "charged": "true",
        "bearing": IS_PREMIUM_BEARING,
        "counted": f"{IS_PREMIUM_BEARING} AND {IS_IN_TOTAL_PREMIUM}",
    }
    charges = sum_by_bucket(
        book.table(COVERAGE_TABLE),
        ["veh_unit_pk"],
        source_cents("full_term_prmm_total"),
        stage_filters,
    )
    has_valid_term = "pol_term > 0 AND cur_term_eff_dt IS NOT NULL"
    category_expr = f"if({is_earning(study)}, if({has_valid_term}, 'earnable', 'bad_term'), 'out_of_scope')"
    vehicles = book.table(VEHICLE_TABLE).selectExpr(
        "veh_unit_pk", *aliased_sql(group_keys, fate=category_expr)
    )
    cents_exprs = {
        "cents_charged": "charged",
        "cents_not_bearing": "charged - bearing",
        "cents_excluded": "bearing - counted",
    }
    for category in ("no_vehicle", "out_of_scope", "bad_term", "earnable"):
        cents_exprs[f"cents_{category}"] = (
            f"if(coalesce(fate, 'no_vehicle') = '{category}', counted, 0)"
        )
    written = join_aggregate(charges, vehicles, "veh_unit_pk").selectExpr(
        *group_keys, *aliased_sql(cents_exprs)
    )

    annual_aggs = {
        "earned": "sum(anul_prmm_total)",
        "repeated": "sum(anul_prmm_total * (copies - 1))",
        "in_exhibit": f"sum({coverage_total_expr('annual', study)})",
    }
    periods = book.weighted.groupBy(*aliased_columns(group_keys), *EARNING_PERIOD).agg(
        *aliased_columns(annual_aggs)
    )
    earned = slice_by_quarter(periods, study).selectExpr(
        *group_keys, *aliased_sql(apply_template("{} * (ticks_ee / 1E4)", annual_aggs))
    )

    sum_columns = aliased_columns(
        apply_template("sum({})", cents_exprs),
        **apply_template("coalesce(sum({}), 0)", annual_aggs),
    )
    totals = publish(
        union_all([written, earned]).groupBy(*group_keys).agg(*sum_columns)
    ).filter("charged IS NOT NULL")
    return totals.selectExpr(
        f"* EXCEPT ({', '.join(annual_aggs)})",
        "earnable - earned AS not_earned",
        "earned",
        "repeated",
        "in_exhibit - earned - repeated AS rounding",
        "in_exhibit",
    )


def onlevel_gap_estimate(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Estimate on-level premium for vehicles that were not re-rated, and the loss ratio with and without it.

    Their losses are counted but their on-level premium is missing. The estimate scales their earned
    premium by the on-level factor of the re-rated vehicles in the same quarter and coverage.
    """
    book = Book(spark, folder, study)
    suffixes = [coverage.lower() for coverage in study.coverages]
    vehicle_count_aggs = {
        f"vehicles_{suffix}": f"count_if(insured_{suffix} > 0)" for suffix in suffixes
    }
    grouped = book.weighted.groupBy(
        *aliased_columns(is_gap="cents_olep_total IS NULL"), *EARNING_PERIOD
    )
    book.weighted = materialize(
        grouped.agg(
            *aliased_columns(period_sum_exprs(suffixes, study), **vehicle_count_aggs)
        ),
        "earning-periods",
    )

    gap_aggs = {}
    for suffix in suffixes:
        earned_expr = f"annual_{suffix} * (ticks_ee / 1E4)"
        measure_exprs = (
            f"if(is_gap, 0, {earned_expr})",
            f"if(is_gap, {earned_expr}, 0)",
            f"if(is_gap, vehicles_{suffix}, 0)",
        )
        for column, expr in zip(
            wide_column_names(GAP_MEASURES, [suffix]), measure_exprs
        ):
            gap_aggs[column] = f"coalesce(sum({expr}), 0)"
    quarters = (
        slice_by_quarter(book.weighted, study)
        .groupBy("yyyyqt")
        .agg(*aliased_columns(gap_aggs))
    )

    def loss_ratio_expr(premium: str) -> str:
        return ratio("loss", f"if({premium} > 0, {premium}, NULL)")

    estimate_expr = f"if(olep > 0 AND rerated_ep > 0.005, gap_ep * {ratio('olep', 'rerated_ep')}, NULL)"
    ratio_exprs = {
        "reported_loss_ratio": loss_ratio_expr("olep"),
        "completed_loss_ratio": loss_ratio_expr("olep + gap_olep"),
    }
    return (
        book.quarter_totals.selectExpr(
            "yyyyqt", "cvg", "coalesce(olep, 0) AS olep", "loss"
        )
        .join(
            unpivot_by_coverage(quarters, ["yyyyqt"], GAP_MEASURES, study),
            ["yyyyqt", "cvg"],
        )
        .selectExpr("*", *aliased_sql(gap_olep=estimate_expr))
        .selectExpr("*", *aliased_sql(ratio_exprs))
    )
