"""Claim severity distributions and catastrophe detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.amounts import from_units, money, money_sum, publish, to_cents
from ratewright.functions.dates import accident_year
from ratewright.functions.expressions import (
    aliased_columns,
    literal,
    literals,
    aliased_sql,
    ratio,
)
from ratewright.operators.calendar import build_day_calendar
from ratewright.plans.book import Book
from ratewright.plans.claims import FEATURE_KEYS
from ratewright.study import STUDY, Study

GROUP_KEYS = ("accident_year", "cvg")
LIMITS = (10_000, 25_000, 50_000, 100_000, 250_000, 500_000)


def get_positive_loss_features(book: Book) -> DataFrame:
    """Return claim features with positive incurred loss, matched to a term or not, with the loss in `cents`."""
    positive_features = book.features.filter("inc_loss > 0")
    return positive_features.selectExpr(
        *FEATURE_KEYS,
        "inc_loss",
        *aliased_sql(accident_year=accident_year("acc_mo"), cents=to_cents("inc_loss")),
    )


def largest_claims(
    spark: SparkSession, folder: str, study: Study = STUDY, top: int = 20
) -> DataFrame:
    """Return the `top` largest features per coverage and year, including ties, with their share of the group's loss.

    Ranking runs on distinct amounts rather than features, and each task emits only its local `top`
    per group. This avoids skew from large groups or from many claims with the same amount.
    """
    features = get_positive_loss_features(Book(spark, folder, study))
    rank_window = f"OVER (PARTITION BY {', '.join(GROUP_KEYS)} ORDER BY cents DESC)"
    amount_counts = features.groupBy(*GROUP_KEYS, "cents").count()
    ranks = (
        amount_counts.selectExpr("*", *aliased_sql(place=f"row_number() {rank_window}"))
        .filter(f"place <= {top}")
        .selectExpr(
            *GROUP_KEYS,
            "cents",
            *aliased_sql(loss_rank=f"sum(count) {rank_window} - count + 1"),
        )
        .filter(f"loss_rank <= {top}")
        .join(
            amount_counts.groupBy(*GROUP_KEYS).agg(
                *aliased_columns(total="sum(cents * count)")
            ),
            list(GROUP_KEYS),
        )
    )
    # Safe to broadcast: there are at most `top` rows per coverage and four-digit year.
    return features.join(F.broadcast(ranks), [*GROUP_KEYS, "cents"]).selectExpr(
        *FEATURE_KEYS,
        "accident_year",
        "inc_loss",
        *aliased_sql(loss_rank="int(loss_rank)", loss_share="cents / total"),
    )


def loss_layers(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    limits: Sequence[int] = LIMITS,
    basic_limit: int = 25_000,
) -> DataFrame:
    """Compute capped loss, excess loss and the increased limit factor at each limit, per coverage and year."""
    agg_exprs = {"features": "count(*)", "total": "sum(cents)"}
    for limit in sorted({*limits, basic_limit}):
        agg_exprs[f"over_{limit}"] = f"count_if(cents > {limit * 100})"
        agg_exprs[f"capped_{limit}"] = f"sum(least(cents, {limit * 100}))"
    group_totals = (
        get_positive_loss_features(Book(spark, folder, study))
        .groupBy(*GROUP_KEYS)
        .agg(*aliased_columns(agg_exprs))
    )
    stack_args = ", ".join(f"{limit}, over_{limit}, capped_{limit}" for limit in limits)
    layers = group_totals.selectExpr(
        "*",
        f"stack({len(limits)}, {stack_args}) AS (loss_limit, features_over, capped)",
    )
    amounts = aliased_sql(
        cents_capped_loss="capped",
        cents_excess_loss="total - capped",
        limit_factor=f"capped / capped_{basic_limit}",
    )
    return publish(
        layers.selectExpr(
            *GROUP_KEYS, "loss_limit", "features", "features_over", *amounts
        )
    )


def approx_severity_quantiles(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    percents: Sequence[int] = (50, 75, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate claim severity quantiles per coverage and year. Each is an observed amount in its group.

    Mergeable sketches avoid sorting each group; the relative rank error is at most 1 / `accuracy`.
    """
    quantiles = f"percentile_approx(cents, array({literals(percent / 100 for percent in percents)}), {accuracy})"
    return (
        get_positive_loss_features(Book(spark, folder, study))
        .groupBy("cvg", "accident_year")
        .agg(
            *aliased_columns(
                features="count(*)", cents=quantiles, pct=f"array({literals(percents)})"
            )
        )
        .selectExpr(
            "cvg", "accident_year", "features", "inline(arrays_zip(pct, cents))"
        )
        .selectExpr(
            "cvg",
            "accident_year",
            "pct",
            "features",
            *aliased_sql(inc_loss=from_units("cents", 2)),
        )
    )


def _flag_catastrophe_days(
    book: Book, baseline_days: int = 90, spike: int = 5, least_features: int = 3
) -> DataFrame:
    """Return comprehensive claim totals and a catastrophe flag for each day of the study.

    Days without a full baseline are never flagged. The unpartitioned windows process only one row per day.
    """
    agg_exprs = aliased_columns(features="count(*)", inc_loss="sum(inc_loss)")
    daily = book.features.filter("cvg = 'COMP'").groupBy("loss_dt").agg(*agg_exprs)
    baseline = f"sum(features) OVER (ORDER BY loss_dt ROWS BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    has_baseline = (
        f"loss_dt >= {literal(book.study.start + timedelta(days=baseline_days))}"
    )
    is_spike = f"features >= {least_features} AND features * {baseline_days} > {spike} * prior_features"
    event_start = (
        "date_add(max(if(is_catastrophe, NULL, loss_dt)) OVER (ORDER BY loss_dt), 1)"
    )
    return (
        build_day_calendar(book.spark, book.study.start, book.study.end, "loss_dt")
        .join(daily, "loss_dt", "left")
        .selectExpr(
            "loss_dt",
            *aliased_sql(
                features="coalesce(features, 0)",
                inc_loss=money("coalesce(inc_loss, 0)"),
            ),
        )
        .selectExpr(
            "*", *aliased_sql(prior_features=baseline, has_baseline=has_baseline)
        )
        .selectExpr("*", *aliased_sql(is_catastrophe=f"has_baseline AND {is_spike}"))
        .selectExpr(
            "*", *aliased_sql(event_start=f"if(is_catastrophe, {event_start}, NULL)")
        )
    )


def catastrophe_days(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    baseline_days: int = 90,
    spike: int = 5,
    least_features: int = 3,
) -> DataFrame:
    """Flag days on which the comprehensive claim count exceeds `spike` times its trailing daily mean.

    Consecutive flagged days form one event. Days without a full baseline within the study are omitted.
    """
    days = _flag_catastrophe_days(
        Book(spark, folder, study), baseline_days, spike, least_features
    )
    return days.filter("has_baseline").drop("has_baseline")


def catastrophe_load(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Smooth annual comprehensive loss by replacing actual catastrophe loss with the long-run catastrophe load.

    All study days are included; initial days without a full baseline count as non-catastrophe.
    `load_factor` is total loss divided by non-catastrophe loss, so smoothing preserves the overall total.
    """
    agg_exprs = aliased_columns(
        events="count_if(loss_dt = event_start)",
        catastrophe_loss=money_sum("if(is_catastrophe, inc_loss, 0)"),
        ordinary_loss=money_sum("if(is_catastrophe, 0, inc_loss)"),
    )
    annual_totals = (
        _flag_catastrophe_days(Book(spark, folder, study))
        .groupBy(*aliased_columns(loss_year="year(loss_dt)"))
        .agg(*agg_exprs)
    )
    load_factor = ratio(
        "sum(catastrophe_loss + ordinary_loss) OVER ()", "sum(ordinary_loss) OVER ()"
    )
    return annual_totals.selectExpr(
        "*",
        *aliased_sql(
            load_factor=load_factor, smoothed_loss=f"ordinary_loss * {load_factor}"
        ),
    )
