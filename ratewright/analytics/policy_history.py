"""Policy history across terms: renewals, lapses and prior claims."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import PAID, publish, source_cents
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    aliased_sql,
)
from ratewright.operators.intervals import (
    explode_interval_boundaries,
    merge_intervals,
    assign_interval_groups,
)
from ratewright.operators.joins import salted_join
from ratewright.operators.ordered import with_next_row
from ratewright.operators.reshape import union_all
from ratewright.plans.book import Book
from ratewright.plans.vehicles import HAS_TERM_KEYS, get_term_spans
from ratewright.study import STUDY, Study

GRACE_DAYS = 30


def with_renewal(
    terms: DataFrame,
    study: Study,
    next_term_cols: tuple[str, ...] = (),
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return terms whose grace period has ended, with the `following` term, `gap_days` and `renewed`.

    `terms` has one row per `pol_num` and `pol_pk` with `start_dt` and `expiry_dt`. A policy's terms
    are sorted in buckets by start date and key range, so a large group policy is spread across tasks.
    """
    bucket_exprs = ["struct(start_dt, shiftright(pol_pk, 20))", "start_dt"]
    with_next_term = with_next_row(
        terms,
        ["pol_num"],
        ["start_dt", "pol_pk"],
        bucket_exprs,
        ["start_dt", *next_term_cols],
    )
    return (
        with_next_term.filter(
            f"expiry_dt < {literal(study.valuation_date - timedelta(days=grace_days))}"
        )
        .selectExpr(
            "*", *aliased_sql(gap_days="datediff(following.start_dt, expiry_dt)")
        )
        .selectExpr(
            "*", *aliased_sql(renewed=f"coalesce(gap_days <= {grace_days}, false)")
        )
    )


def term_renewals(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Return each expired term with the next term, the gap between them and the initial premium of each."""
    terms = (
        Book(spark, folder, study.without_onlevel())
        .priced.filter(HAS_TERM_KEYS)
        .groupBy("pol_num", "pol_pk", "pol_state_eff_dt")
        .agg(
            *aliased_columns(
                row_xptn_dt="max(row_xptn_dt)", cents="sum(cents_ft_prmm_total)"
            )
        )
        .groupBy("pol_num", "pol_pk")
        .agg(
            *aliased_columns(
                start_dt="min(pol_state_eff_dt)",
                expiry_dt="max(row_xptn_dt)",
                cents_premium="min_by(cents, pol_state_eff_dt)",
            )
        )
    )
    next_term_exprs = aliased_sql(
        next_pol_pk="following.pol_pk", cents_next_premium="following.cents_premium"
    )
    renewals = with_renewal(terms, study, ("pol_pk", "cents_premium"))
    return publish(
        renewals.selectExpr(*terms.columns, *next_term_exprs, "gap_days", "renewed")
    )


def coverage_spells(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return each policy's continuous coverage periods, with vehicle and term counts and the preceding lapse."""
    vehicles = Book(spark, folder, study).scoped.filter("pol_num IS NOT NULL")
    vehicle_starts = vehicles.groupBy("pol_num", "pol_state_eff_dt", "pol_pk").agg(
        *aliased_columns(vehicles="count(*)")
    )
    interval_groups = assign_interval_groups(
        vehicles, ["pol_num"], "pol_state_eff_dt", "row_xptn_dt"
    )
    return (
        salted_join(
            vehicle_starts,
            interval_groups,
            ["pol_num", "pol_state_eff_dt"],
            spread=["pol_pk"],
            census=vehicles,
        )
        .groupBy("pol_num", "spell_no")
        .agg(
            *aliased_columns(
                start_dt="min(pol_state_eff_dt)",
                expiry_dt="max(row_xptn_dt)",
                vehicles="sum(vehicles)",
                terms="count(DISTINCT pol_pk)",
                lapse_days="max(gap_days)",
            )
        )
    )


def prior_claims_at_term_start(
    spark: SparkSession, folder: str, study: Study = STUDY, lookback_days: int = 1095
) -> DataFrame:
    """Return point-in-time claim history as of each term's start date, excluding later transactions.

    A transaction is visible from the day after the later of its own date and the loss date, until the loss leaves
    the lookback window. One sweep-line pass per policy covers all its terms, avoiding a range join to transactions.
    """
    book = Book(spark, folder, study)
    terms = get_term_spans(book.scoped).drop("expiry_dt")
    transaction_intervals = (
        book.records.filter(
            "pol_num IS NOT NULL AND loss_dt IS NOT NULL AND trans_ts IS NOT NULL"
        )
        .selectExpr(
            "*",
            *aliased_sql(
                opens="date_add(greatest(loss_dt, date(trans_ts)), 1)",
                closes=f"date_add(loss_dt, {lookback_days + 1})",
            ),
        )
        .filter("opens < closes")
    )
    claim_intervals = merge_intervals(
        transaction_intervals.filter("clm_num IS NOT NULL"),
        ["pol_num", "clm_num"],
        "opens",
        "closes",
    )
    keys = ("pol_num", "start_dt")
    events = [
        explode_interval_boundaries(
            transaction_intervals, "opens", "closes", "start_dt"
        ).selectExpr(
            *keys, "loss_dt", *aliased_sql(paid=f"step * {source_cents(PAID)}")
        ),
        explode_interval_boundaries(
            claim_intervals, "opens", "closes", "start_dt"
        ).selectExpr(*keys, *aliased_sql(claims="step")),
        terms.selectExpr(*keys, *aliased_sql(asked="true")),
    ]
    daily = (
        union_all(events)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                apply_template("sum({})", ["paid", "claims"]),
                **apply_template("max({})", ["loss_dt", "asked"]),
            )
        )
    )
    policy_window = "OVER (PARTITION BY pol_num ORDER BY start_dt)"
    history = daily.selectExpr(
        *keys,
        "asked",
        *aliased_sql(
            apply_template("sum({}) " + policy_window, ["paid", "claims"]),
            age=f"datediff(start_dt, max(loss_dt) {policy_window})",
        ),
    )
    measure_exprs = aliased_sql(
        prior_claims="coalesce(claims, 0)",
        cents_prior_paid="coalesce(paid, 0)",
        days_since_loss=f"if(age <= {lookback_days}, age, NULL)",
    )
    return publish(
        salted_join(terms, history.filter("asked"), keys, spread=["pol_pk"]).selectExpr(
            *terms.columns, *measure_exprs
        )
    )
