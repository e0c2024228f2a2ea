"""Alternative ways to match claims to in-force cover periods without duplicating claim rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import money
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
)
from ratewright.operators.joins import salted_join
from ratewright.plans.book import Book
from ratewright.plans.claims import FEATURE_KEYS, LATEST_TERM, join_claims_to_periods
from ratewright.study import STUDY, Study

POLICY_DAY_KEYS = ("pol_num", "loss_dt")
POLICY_PERIOD_KEYS = ("pol_num", "pol_state_eff_dt", "row_xptn_dt")


def aggregate_periods_by_loss_date(
    records: DataFrame, periods: DataFrame, study: Study, /, **aggregates: str
) -> DataFrame:
    """Aggregate the in-force periods for each policy and loss date in `records`, omitting unmatched dates.

    Loss dates are deduplicated first, which avoids joining each of a fleet's claims to each of its periods.
    """
    loss_dates = records.select(*POLICY_DAY_KEYS).distinct()
    return (
        join_claims_to_periods(loss_dates, periods, study)
        .groupBy(*POLICY_DAY_KEYS)
        .agg(*aliased_columns(aggregates))
    )


def join_daily_aggregates(
    claims: DataFrame, daily_aggregates: DataFrame, records: DataFrame
) -> DataFrame:
    """Left-join the aggregates to claims on policy and loss date, using `records` to detect hot keys."""
    return salted_join(
        claims,
        daily_aggregates,
        POLICY_DAY_KEYS,
        "left",
        spread=claims.columns,
        census=records,
    )


def claim_attach_once(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Assign each claim feature to at most one term, and report the loss overcounted by overlapping periods."""
    book = Book(spark, folder, study)
    count_exprs = {"periods": "count(*)", "terms": "count(DISTINCT pol_pk)"}
    daily_aggregates = aggregate_periods_by_loss_date(
        book.records, book.periods, study, pol_pk=LATEST_TERM, **count_exprs
    )
    return join_daily_aggregates(
        book.features, daily_aggregates, book.records
    ).selectExpr(
        *FEATURE_KEYS,
        "inc_loss",
        "pol_pk",
        *aliased_sql(
            apply_template("coalesce({}, 0)", count_exprs),
            overcounted_loss=money("inc_loss * coalesce(periods - 1, 0)"),
        ),
    )


def vehicles_in_force_at_loss(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Count the vehicles covered by each claim feature's policy on the loss date."""
    book = Book(spark, folder, study)
    count_exprs = {
        "vehicles": "count(*)",
        "full_cvg_vehicles": "count_if(full_cvg_flg = 'Y')",
    }
    periods = book.scoped.groupBy(*POLICY_PERIOD_KEYS).agg(
        *aliased_columns(count_exprs, veh_unit_pk="min(veh_unit_pk)")
    )
    daily_aggregates = aggregate_periods_by_loss_date(
        book.records,
        periods,
        study,
        **apply_template("sum({})", count_exprs),
        first_veh_unit_pk="min(veh_unit_pk)",
    )
    joined = join_daily_aggregates(book.features, daily_aggregates, book.records)
    return joined.selectExpr(
        *FEATURE_KEYS,
        *aliased_sql(apply_template("coalesce({}, 0)", count_exprs)),
        "first_veh_unit_pk",
    )
