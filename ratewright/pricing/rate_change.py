"""Rate changes that meet an overall premium target subject to per-term caps and floors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import publish
from ratewright.functions.expressions import aliased_columns, literal, aliased_sql
from ratewright.plans.book import Book
from ratewright.sources.scratch import materialize
from ratewright.study import STUDY, Study

NUM_BINS = 4096


def solve_piecewise_linear(
    hinges: DataFrame, low: float, high: float, target: float
) -> float:
    """Solve sum(slope * max(x - knot, 0)) = `target` for x between the positive bounds `low` and `high`.

    The sum must be non-decreasing in x. Each pass bins the knots, evaluates the sum exactly at every
    bin edge and narrows the interval by a factor of `NUM_BINS`. Once the interval contains no knots,
    the solution is found by linear interpolation.
    """
    while high > low * (1 + 1e-10):
        log_bin_width = math.log(high / low) / NUM_BINS
        edges = low * np.exp(log_bin_width * np.arange(NUM_BINS + 1))
        upper_edge_expr = f"greatest(least(floor(ln(knot / {literal(low)}) / {literal(log_bin_width)}) + 1, {NUM_BINS + 1}), 0)"
        bins = (
            hinges.groupBy(*aliased_columns(edge=upper_edge_expr))
            .agg(*aliased_columns(slope="sum(slope)", offset="sum(slope * knot)"))
            .toArrow()
        )
        nonempty_bins = bins["edge"].to_numpy()
        slope, offset = (
            np.bincount(nonempty_bins, bins[name].to_numpy(), NUM_BINS + 2).cumsum()[
                :-1
            ]
            for name in ("slope", "offset")
        )
        edge_values = np.maximum.accumulate(slope * edges - offset)
        upper = int(np.clip(np.searchsorted(edge_values, target), 1, NUM_BINS))
        if upper not in nonempty_bins:
            return float(
                np.interp(
                    target,
                    edge_values[upper - 1 : upper + 1],
                    edges[upper - 1 : upper + 1],
                )
            )
        low = float(edges[upper - 1])
        high = float(edges[upper])
    return (low + high) / 2


def cap_rate_change(
    terms: DataFrame, overall: float, floor: float, ceiling: float
) -> DataFrame:
    """Add the uniform `multiplier` on `onlevel_premium` that yields `overall` times total `current_premium`.

    Each term's `new_premium` is clamped between `floor` and `ceiling` times its current premium.
    `terms` is scanned multiple times, so it should be materialized.
    """
    if not 0 < floor <= overall <= ceiling:
        raise ValueError(
            "the overall change must lie between a positive floor and the ceiling"
        )
    min_premium, max_premium = (
        f"{literal(float(bound))} * current_premium" for bound in (floor, ceiling)
    )
    floor_knot = f"{min_premium} / onlevel_premium"
    ceiling_knot = f"{max_premium} / onlevel_premium"
    low, high, current_total = terms.selectExpr(
        f"min({floor_knot})", f"max({ceiling_knot})", "sum(current_premium)"
    ).first()
    hinges = terms.selectExpr(
        f"stack(2, {floor_knot}, double(onlevel_premium), {ceiling_knot}, -double(onlevel_premium)) AS (knot, slope)"
    )
    multiplier = literal(
        1.0
        if current_total is None
        else solve_piecewise_linear(
            hinges, low, high, (overall - floor) * current_total
        )
    )
    return terms.selectExpr(
        "*",
        *aliased_sql(
            multiplier=multiplier,
            new_premium=f"least(greatest({multiplier} * onlevel_premium, {min_premium}), {max_premium})",
        ),
    )


def capped_rate_change(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    overall: float = 1.06,
    floor: float = 0.90,
    ceiling: float = 1.15,
) -> DataFrame:
    """Compute capped new premiums from on-level premium for terms in force on the valuation date."""
    terms = (
        Book(spark, folder, study.with_onlevel_total_only())
        .priced.filter(
            f"row_xptn_dt > {literal(study.valuation_date)} AND pol_pk IS NOT NULL"
        )
        .filter("anul_prmm_total > 0 AND cents_olep_total > 0")
        .groupBy("pol_pk")
        .agg(
            *aliased_columns(
                current_premium="sum(anul_prmm_total)",
                cents_onlevel_premium="sum(cents_olep_total)",
            )
        )
    )
    return cap_rate_change(
        materialize(publish(terms), "in-force-terms"), overall, floor, ceiling
    )
