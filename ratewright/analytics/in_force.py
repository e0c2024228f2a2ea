"""In-force counts and premium roll-forward over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    aliased_sql,
)
from ratewright.operators.calendar import build_day_calendar, split_by_quarter
from ratewright.operators.intervals import explode_interval_boundaries, merge_intervals
from ratewright.operators.reshape import union_all
from ratewright.plans.book import Book
from ratewright.plans.vehicles import COVER_DATE_COLUMNS, IS_COVERED
from ratewright.sources.schemas import VEHICLE_TABLE
from ratewright.study import STUDY, Study


def daily_in_force(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Count vehicles and distinct policies in force on each day of the study, with vehicle starts and expiries.

    Both counts are running sums of start and end deltas over one row per calendar day. Each policy's
    intervals are merged first, which gives an exact distinct count without exploding them into days.
    """
    vehicles = Book(spark, folder, study).table(VEHICLE_TABLE).filter(IS_COVERED)
    policy_intervals = merge_intervals(
        vehicles.filter("pol_num IS NOT NULL"), ["pol_num"], *COVER_DATE_COLUMNS
    )
    deltas = union_all(
        explode_interval_boundaries(intervals, *COVER_DATE_COLUMNS, "day").selectExpr(
            "day", *aliased_sql({count_col: "step"})
        )
        for count_col, intervals in {
            "vehicles": vehicles,
            "policies": policy_intervals,
        }.items()
    )
    first_day = literal(study.start)
    event_counts = {
        "started": f"count_if(vehicles > 0 AND day >= {first_day})",
        "ended": f"count_if(vehicles < 0 AND day >= {first_day})",
    }
    count_cols = ("vehicles", "policies")
    daily = deltas.groupBy(
        *aliased_columns(as_of_dt=f"greatest(day, {first_day})")
    ).agg(*aliased_columns(apply_template("sum({})", count_cols), **event_counts))
    return (
        build_day_calendar(spark, study.start, study.end, "as_of_dt")
        .join(daily, "as_of_dt", "left")
        .selectExpr(
            "as_of_dt",
            *aliased_sql(
                apply_template(
                    "coalesce(sum({}) OVER (ORDER BY as_of_dt), 0)", count_cols
                ),
                **apply_template("coalesce({}, 0)", event_counts),
            ),
        )
    )


def monthly_premium_roll_forward(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Compute written, earned and unearned premium per company and month.

    Unearned premium is computed from the remaining days instead of carried forward each month, so it
    accumulates no floating-point error and is exactly zero once nothing is in force.
    """
    periods = (
        Book(spark, folder, study.without_onlevel())
        .priced.filter("year_days IS NOT NULL")
        .groupBy("co_cd", *COVER_DATE_COLUMNS)
        .agg(
            *aliased_columns(
                daily_premium="sum(anul_prmm_total / year_days)",
                daily_exposure="sum(1 / year_days)",
            )
        )
    )
    first_month, last_month = (
        day.year * 12 + day.month for day in (study.start, study.last_day)
    )

    def clamped_month_expr(day: str) -> str:
        return f"greatest(least(year({day}) * 12 + month({day}), {last_month}), {first_month})"

    def month_start_expr(month: str) -> str:
        return f"add_months({literal(study.start)}, {month} - {first_month})"

    start, end = COVER_DATE_COLUMNS
    earned_days = (
        f"greatest(datediff(least({end}, closes), greatest({start}, opens)), 0)"
    )
    amounts = {
        "ee": f"sum(daily_exposure * {earned_days})",
        "written": f"sum(daily_premium * if({start} >= opens AND {start} < closes, datediff({end}, {start}), 0))",
        "earned": f"sum(daily_premium * {earned_days})",
        "unearned": f"sum(daily_premium * if({start} < closes, greatest(datediff({end}, closes), 0), 0))",
    }
    monthly_totals = (
        periods.selectExpr(
            "*",
            *aliased_sql(
                month=f"explode(sequence({clamped_month_expr(start)}, {clamped_month_expr(end)}))"
            ),
        )
        .selectExpr(
            "*",
            *aliased_sql(
                opens=month_start_expr("month"), closes=month_start_expr("month + 1")
            ),
        )
        .groupBy("co_cd", "month")
        .agg(*aliased_columns(amounts))
    )
    # Explode the totals across all study months, so months with no data still get a row.
    calendar = monthly_totals.selectExpr(
        "*", *aliased_sql(shown=f"explode(sequence({first_month}, {last_month}))")
    )
    return calendar.groupBy(
        "co_cd", *aliased_columns(month_start=month_start_expr("shown"))
    ).agg(*aliased_columns(apply_template("sum(if(month = shown, {}, 0))", amounts)))


def approx_policy_counts(
    spark: SparkSession, folder: str, study: Study = STUDY, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct policies in force per territory for each quarter, each year and the whole study.

    One HyperLogLog sketch is built per territory and quarter, and each rollup is a union of those sketches.
    With 2 ** 14 registers the standard error is 0.8%.
    """
    vehicles = Book(spark, folder, study).scoped.filter("pol_num IS NOT NULL")
    # Hash the policy number because the sketch ignores empty strings.
    policies = vehicles.selectExpr(
        "terrty_cd", *COVER_DATE_COLUMNS, *aliased_sql(policy="xxhash64(pol_num)")
    )
    return (
        split_by_quarter(policies, *COVER_DATE_COLUMNS, study.start, study.end)
        .groupBy("terrty_cd", "yyyy", "yyyyqt")
        .agg(*aliased_columns(sketch=f"hll_sketch_agg(policy, {sketch_bits})"))
        .selectExpr(
            "terrty_cd AS own",
            "sketch",
            "stack(3, 'quarter', yyyyqt, 'year', yyyy, 'all', 0) AS (period_type, period_id)",
        )
        .selectExpr(
            "*",
            "stack(2, false, own, true, string(NULL)) AS (all_territories, terrty_cd)",
        )
        .groupBy("period_type", "period_id", "all_territories", "terrty_cd")
        .agg(*aliased_columns(policies="hll_sketch_estimate(hll_union_agg(sketch))"))
    )
