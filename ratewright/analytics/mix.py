"""Decomposition of claim frequency changes into business mix and experience effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.dates import year_of_quarter
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
    ratio,
)
from ratewright.operators.joins import join_aggregate
from ratewright.operators.reshape import unpivot_columns, wide_column_names
from ratewright.plans.attributes import ATTRIBUTES
from ratewright.plans.book import Book
from ratewright.plans.quarterly import sum_by_coverage
from ratewright.study import STUDY, Study

MEASURES = ("ticks_ee", "rptxcwop")


def decompose_frequency_change(
    class_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Decompose year-over-year frequency change, given `ee` and `rptxcwop` per key, `class` and `accident_year`.

    The mix effect weights each class's change in share by its two-year mean frequency, or by the only
    year available. A share is exposure divided by the year's total, so only sums are needed.
    """
    prior_freq, current_freq = (
        ratio(f"{prefix}claims", f"{prefix}ee") for prefix in ("prior_", "")
    )
    agg_exprs = {}
    for prefix, condition in (("prior_", "is_prior"), ("", "NOT is_prior")):
        agg_exprs[f"{prefix}ee"] = f"sum(ee) FILTER (WHERE {condition})"
        agg_exprs[f"{prefix}claims"] = f"sum(rptxcwop) FILTER (WHERE {condition})"
    return (
        class_totals.selectExpr(
            "*", *aliased_sql(is_prior="explode(array(false, true))")
        )
        .groupBy(
            *keys,
            "class",
            *aliased_columns(accident_year="accident_year + int(is_prior)"),
        )
        .agg(*aliased_columns(agg_exprs))
        .selectExpr(
            "*",
            *aliased_sql(
                mean=f"coalesce(({prior_freq} + {current_freq}) / 2, {prior_freq}, {current_freq})"
            ),
        )
        .groupBy(*keys, "accident_year")
        .agg(
            *aliased_columns(
                prior_frequency=ratio("sum(prior_claims)", "sum(prior_ee)"),
                frequency=ratio("sum(claims)", "sum(ee)"),
                mix_effect=f"{ratio('sum(ee * mean)', 'sum(ee)')} - {ratio('sum(prior_ee * mean)', 'sum(prior_ee)')}",
            )
        )
        .filter("mix_effect IS NOT NULL")
        .selectExpr(
            "*",
            *aliased_sql(experience_effect="frequency - prior_frequency - mix_effect"),
        )
    )


def frequency_mix_shift(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Split year-over-year frequency change into mix shift and within-class change for each attribute."""
    book = Book(spark, folder, study.without_onlevel())
    exposed_sums = {
        column: f"sum({column}) FILTER (WHERE ticks_ee_{coverage.lower()} > 0)"
        for coverage in study.coverages
        for column in wide_column_names(MEASURES, [coverage])
    }
    # Aggregate quarters into years first, so attributes are unpivoted once per term and year.
    term_years = book.experience.groupBy(
        "pol_pk", *aliased_columns(accident_year=year_of_quarter("yyyyqt"))
    ).agg(*aliased_columns(exposed_sums))
    enriched = join_aggregate(term_years, book.terms(*attributes), "pol_pk")
    attribute_exprs = apply_template("string({})", attributes)
    levels = unpivot_columns(
        enriched,
        ["accident_year", *exposed_sums],
        attribute_exprs,
        "attribute",
        "class",
    )
    class_totals = sum_by_coverage(
        levels,
        ["attribute", "class", "accident_year"],
        MEASURES,
        study,
        exposed_only=True,
    )
    return decompose_frequency_change(class_totals, ["attribute", "cvg"])
