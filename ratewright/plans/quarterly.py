"""Exposure, premium and claims per policy term and accident quarter.

The intermediate experience table is wide: one row per term and quarter, with `<measure>_<coverage>`
columns. It is unpivoted to long format last to avoid shuffling one row per coverage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratewright.functions.amounts import (
    exposure_units,
    money,
    publish,
    sum_of_products,
    to_cents,
)
from ratewright.functions.dates import quarter_id, quarter_index
from ratewright.functions.expressions import (
    sum_columns,
    apply_template,
    aliased_columns,
    literal,
    aliased_sql,
)
from ratewright.operators.calendar import split_by_quarter
from ratewright.operators.joins import key_join
from ratewright.operators.reshape import (
    pivot_categories,
    unpivot_categories,
    wide_column_names,
)
from ratewright.operators.sizing import repartition_by_keys
from ratewright.plans.premium import period_sum_exprs
from ratewright.study import Study

ONLEVEL_MEASURES = ("dollars_olep", "micros_olep")
CLAIM_MEASURES = ("cents_loss", "rpt_cnt", "rptxcwop")


def premium_measures(study: Study) -> tuple[str, ...]:
    return ("ticks_ee", "ep", *(ONLEVEL_MEASURES if study.onlevel_tables else ()))


def slice_by_quarter(periods: DataFrame, study: Study) -> DataFrame:
    """Split earning periods by study quarter and add `days` and exposure to each slice."""
    return (
        split_by_quarter(periods, "pol_state_eff_dt", "end_dt", study.start, study.end)
        .selectExpr("*", *aliased_sql(days="datediff(slice_end_dt, stt_dt)"))
        .selectExpr("*", *aliased_sql(ticks_ee=exposure_units("days", "year_days", 4)))
    )


def compute_earned_by_quarter(
    weighted_vehicles: DataFrame,
    keys: Sequence[str],
    study: Study,
    estimated_rows: int = 0,
) -> DataFrame:
    """Compute exposure, earned premium and on-level premium for each coverage per key and quarter.

    Vehicles are pre-aggregated by earning period. This caps the rows per key at the number of
    distinct date pairs, so partitioning by key alone is safe from skew, and slicing, aggregation
    and later joins on the key need no further shuffle. Periods are exploded into quarters after
    that shuffle, so it is sized by `estimated_rows`, the expected row count after the explode.
    """
    parts = [coverage.lower() for coverage in study.coverages]
    periods = (
        weighted_vehicles.filter(f"end_dt > {literal(study.start)}")
        .groupBy(*keys, "pol_state_eff_dt", "end_dt", "year_days")
        .agg(*aliased_columns(period_sum_exprs(parts, study)))
    )
    if keys:
        periods = repartition_by_keys(periods, keys, estimated_rows)
    sum_exprs = {}
    for part in parts:
        # Vehicles without the coverage contribute zero, even when their exposure is null.
        sum_exprs[f"ticks_ee_{part}"] = (
            f"sum(coalesce(ticks_ee * insured_{part}, if(insured_{part} < copies, 0, NULL)))"
        )
        sum_exprs[f"ep_{part}"] = f"sum(annual_{part} * (ticks_ee / 1E4))"
        if study.onlevel_tables:
            sum_exprs.update(
                sum_of_products(f"olep_{part}", f"cents_onlevel_{part}", "ticks_ee")
            )
    return (
        slice_by_quarter(periods, study)
        .groupBy(*keys, "yyyyqt")
        .agg(*aliased_columns(sum_exprs))
    )


def pivot_claims_by_quarter(
    term_claims: DataFrame, study: Study, estimated_rows: int = 0
) -> DataFrame:
    """Pivot claims to one row per term and `claim_quarter`.

    The result is co-partitioned by term with premium computed using the same `estimated_rows`.
    """
    losses = term_claims.selectExpr(
        "*", *aliased_sql(cents_loss=to_cents(study.loss_basis), claim_quarter="yyyyqt")
    )
    repartitioned = repartition_by_keys(losses, ["pol_pk"], estimated_rows)
    return pivot_categories(
        repartitioned, ["pol_pk", "claim_quarter"], CLAIM_MEASURES, study.coverages
    )


def with_claims(
    wide_premium: DataFrame, wide_claims: DataFrame, study: Study
) -> DataFrame:
    """Left join claims to premium, ordering columns by coverage. Claims in a quarter without premium are dropped."""
    # Both sides are partitioned by term, with few quarters per term. A non-equi condition on the quarter
    # preserves that partitioning; an equality would make it a join key and reshuffle the wide rows.
    joined = key_join(
        wide_premium,
        wide_claims.hint("merge"),
        ["pol_pk"],
        "left",
        condition="yyyyqt - claim_quarter = 0",
    )
    measure_exprs = {
        **apply_template("{}", wide_premium.columns[2:]),
        **apply_template("coalesce({}, 0)", wide_claims.columns[2:]),
    }
    ordered_exprs = {
        column: expr
        for coverage in study.coverages
        for column, expr in measure_exprs.items()
        if column.endswith(f"_{coverage.lower()}")
    }
    return joined.selectExpr("pol_pk", "yyyyqt", *aliased_sql(ordered_exprs))


def filter_claims_with_premium(
    term_claims: DataFrame, earning_vehicles: DataFrame, study: Study
) -> DataFrame:
    """Filter term-quarter claim totals to the quarters in which the term earns premium."""
    first_quarter = quarter_id(
        quarter_index(f"greatest(pol_state_eff_dt, {literal(study.start)})")
    )
    last_quarter = quarter_id(quarter_index("date_sub(end_dt, 1)"))
    spans = earning_vehicles.selectExpr(
        "pol_pk", *aliased_sql(first_earned=first_quarter, last_earned=last_quarter)
    ).distinct()
    is_earning_quarter = (
        "yyyyqt BETWEEN first_earned AND last_earned AND yyyyqt % 100 <= 4"
    )
    return key_join(
        term_claims,
        spans.hint("merge"),
        ["pol_pk"],
        "left_semi",
        condition=is_earning_quarter,
    )


def quarter_totals(
    weighted_vehicles: DataFrame, matched_claims: DataFrame, study: Study
) -> DataFrame:
    """Return book-level experience per quarter and coverage, in the published long format.

    Premium is aggregated directly from vehicles to date pairs, avoiding a shuffle by term.
    """
    earned = unpivot_by_coverage(
        compute_earned_by_quarter(weighted_vehicles, [], study),
        ["yyyyqt"],
        premium_measures(study),
        study,
    )
    count_columns = ["rpt_cnt", "rptxcwop"]
    losses = matched_claims.groupBy("yyyyqt", "cvg").agg(
        *aliased_columns(apply_template("sum({})", [study.loss_basis, *count_columns]))
    )
    measure_exprs = aliased_sql(
        loss=money(f"coalesce({study.loss_basis}, 0)"),
        **apply_template("coalesce({}, 0)", count_columns),
    )
    return earned.join(losses, ["yyyyqt", "cvg"], "left").selectExpr(
        *earned.columns, *measure_exprs
    )


def unpivot_by_coverage(
    wide_df: DataFrame, keys: Sequence[str], measures: Sequence[str], study: Study
) -> DataFrame:
    """Unpivot a wide table to the published long format: keys, `cvg` and measures."""
    projected = wide_df.selectExpr(*keys, *wide_column_names(measures, study.coverages))
    return publish(unpivot_categories(projected, measures, study.coverages))


def sum_by_coverage(
    experience: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    study: Study,
    *,
    exposed_only: bool = False,
) -> DataFrame:
    """Sum experience per key and coverage, treating nulls as zero, in the published long format.

    With `exposed_only`, each term-quarter row contributes only to coverages where it has positive
    exposure. In that case, `measures` must include exposure.
    """
    sum_exprs = {}
    for coverage in study.coverages:
        filter_clause = (
            f"FILTER (WHERE ticks_ee_{coverage.lower()} > 0)" if exposed_only else ""
        )
        sum_exprs.update(
            apply_template(
                "coalesce(sum({}) " + filter_clause + ", 0)",
                wide_column_names(measures, [coverage]),
            )
        )
    totals = unpivot_by_coverage(
        experience.groupBy(*keys).agg(*aliased_columns(sum_exprs)),
        keys,
        measures,
        study,
    )
    return totals.filter("ee > 0") if exposed_only else totals


def coverage_total_expr(measure: str, study: Study) -> str:
    """Return an expression for the row-wise sum of a measure across a wide table's coverage columns."""
    return sum_columns(wide_column_names([measure], study.coverages))
