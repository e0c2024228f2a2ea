"""Aggregation of reserve records into claim features, and of features to policy terms."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from ratewright import codes
from ratewright.functions.amounts import (
    INCURRED,
    PAID,
    from_units,
    money_sum,
    source_cents,
)
from ratewright.functions.dates import accident_quarter
from ratewright.functions.expressions import (
    aliased_columns,
    case_when,
    literal,
    aliased_sql,
    is_in,
)
from ratewright.operators.intervals import interval_join
from ratewright.plans.vehicles import COVER_DATE_COLUMNS
from ratewright.study import Study

# A feature is one coverage of one claim.
FEATURE_KEYS = ("pol_num", "clm_num", "acc_mo", "loss_dt", "cvg")
FEATURE_AGGREGATES = {
    "feature_cnt": "count(*)",
    "inc_loss": from_units(f"sum({source_cents(INCURRED)})", 2),
    "paid_loss": from_units(f"sum({source_cents(PAID)})", 2),
}

# Closed without payment. The exhibits treat every feature as closed, so only the payment matters.
CWOP = "if(paid_loss <= 0, 1, 0)"

DAY_KEYS = ("pol_num", "loss_dt", "cvg", "yyyyqt")
TERM_QUARTER_KEYS = ("pol_pk", "cvg", "yyyyqt")
CLAIM_AGGREGATES = {
    "rpt_cnt": "sum(rpt_cnt)",
    "rptxcwop": "sum(rptxcwop)",
    "incurred": money_sum("incurred"),
    "paid": money_sum("paid"),
}

# Select the term of the in-force period with the latest effective date; the highest key breaks ties.
LATEST_TERM = "max(struct(pol_state_eff_dt, pol_pk)).pol_pk"

NOT_VOID = "(void_flg IS NULL OR void_flg = 'N')"
IS_MAPPED = f"cvg != {literal(codes.UNMAPPED_COVERAGE)}"


def in_scope(study: Study) -> str:
    """Build the SQL predicate for the study's reserve records. Records with a null cause are excluded."""
    equality_filters = {"prod_cd": study.product, "policy_state": study.state}
    return " AND ".join(
        [
            *(
                f"{column} = {literal(value)}"
                for column, value in equality_filters.items()
            ),
            is_in("co_cd", study.companies),
            f"acc_mo >= {study.first_accident_month}",
            f"prmy_acc_cause != {literal(study.excluded_cause)}",
            NOT_VOID,
        ]
    )


def filter_reserve_records(reserves: DataFrame, study: Study) -> DataFrame:
    """Filter reserve records to the study's scope and add the analysis coverage `cvg`."""
    rules = (
        (rule.coverage, is_in(rule.column, rule.codes)) for rule in study.claim_rules
    )
    return reserves.filter(in_scope(study)).selectExpr(
        "*", *aliased_sql(cvg=case_when(rules, literal(codes.UNMAPPED_COVERAGE)))
    )


def aggregate_features(records: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Aggregate mapped records by feature, including any `extra_aggregates`. Also supports streaming DataFrames."""
    features = (
        records.filter(IS_MAPPED)
        .groupBy(*FEATURE_KEYS)
        .agg(*aliased_columns(FEATURE_AGGREGATES, **extra_aggregates))
    )
    return features.selectExpr(
        "*", *aliased_sql(close_cnt="feature_cnt", rpt_cnt="1", cwop_cnt=CWOP)
    )


def join_claims_to_periods(
    claims: DataFrame, periods: DataFrame, study: Study, **options: Any
) -> DataFrame:
    """Join claims to every period of their policy that covers the loss date, using `interval_join`."""
    span = (study.start, study.valuation_date)
    return interval_join(
        claims,
        periods,
        ["pol_num"],
        "loss_dt",
        *COVER_DATE_COLUMNS,
        span=span,
        **options,
    )


def compute_feature_measures(features: DataFrame) -> DataFrame:
    """Add the per-feature measures that `CLAIM_AGGREGATES` sums."""
    return features.selectExpr(
        "*",
        *aliased_sql(
            rptxcwop="rpt_cnt - cwop_cnt", incurred="inc_loss", paid="paid_loss"
        ),
    )


def roll_up_to_terms(
    measures: DataFrame, periods: DataFrame, study: Study, once: bool = False
) -> DataFrame:
    """Aggregate claim measures by term, coverage and accident quarter.

    A claim counts in every cover period that contains its loss date, or with `once` only under `LATEST_TERM`.
    Claims are pre-aggregated by policy and day, so a policy's rows on that side of the join
    are bounded by the date range rather than by its claim count.
    """
    measures_with_quarter = measures.selectExpr(
        "*", *aliased_sql(yyyyqt=accident_quarter("acc_mo"))
    )
    daily_totals = measures_with_quarter.groupBy(*DAY_KEYS).agg(
        *aliased_columns(CLAIM_AGGREGATES)
    )
    joined = join_claims_to_periods(daily_totals, periods, study)
    if once:
        joined = joined.groupBy(*daily_totals.columns).agg(
            *aliased_columns(pol_pk=LATEST_TERM)
        )
    return joined.groupBy(*TERM_QUARTER_KEYS).agg(*aliased_columns(CLAIM_AGGREGATES))
