"""Rating factors fitted jointly to avoid double-counting the effects of correlated attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import from_units, publish
from ratewright.functions.dates import year_of_quarter
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    aliased_sql,
)
from ratewright.operators.joins import join_aggregate, key_join
from ratewright.operators.reshape import unpivot_columns
from ratewright.plans.book import Book
from ratewright.plans.claims import compute_feature_measures, roll_up_to_terms
from ratewright.plans.quarterly import coverage_total_expr, sum_by_coverage
from ratewright.pricing.multiplicative import BASE, Factors, fit_factors
from ratewright.sources.scratch import materialize
from ratewright.study import STUDY, Study


def build_factor_table(
    cells_df: DataFrame, factors: Factors, **agg_exprs: str
) -> DataFrame:
    """Return the factor and `agg_exprs` totals per coverage and attribute value, plus a base row per coverage."""
    attribute_exprs = {BASE: "string(NULL)", **apply_template("{}", factors.attributes)}
    keys = ["cvg", "attribute", "attribute_value"]
    totals_df = (
        unpivot_columns(cells_df, ["*"], attribute_exprs, *keys[1:])
        .groupBy(*keys)
        .agg(*aliased_columns(agg_exprs))
    )
    return key_join(
        totals_df, factors.table.toDF(*keys, "factor"), keys, null_safe=True
    )


def frequency_model(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    attributes: Sequence[str] = (
        "undwrtg_tier",
        "max_exp",
        "homeowner",
        "singlemulticar",
        "terr",
    ),
) -> DataFrame:
    """Fit a Poisson model of paid claims per car-year for each coverage with paid claims.

    A unit ridge penalty shrinks the factors of low-exposure classes toward 1 and makes the solution unique.
    """
    book = Book(spark, folder, study.without_onlevel())
    cells_df = sum_by_coverage(
        book.experience_with(*attributes),
        attributes,
        ["ticks_ee", "rptxcwop"],
        study,
        exposed_only=True,
    )
    cells_df = materialize(cells_df, "frequency-cells")
    factors = fit_factors(cells_df, attributes, "rptxcwop", "ee", model_column="cvg")
    return build_factor_table(
        cells_df,
        factors,
        ee="CAST(sum(ee) AS DECIMAL(18, 4))",
        rptxcwop="sum(rptxcwop)",
    )


def severity_model(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    attributes: Sequence[str] = ("undwrtg_tier", "bi_lmt"),
) -> DataFrame:
    """Fit a gamma model of claim severity for each coverage, by accident year and policy term attributes.

    Each claim is assigned to a single term. The year factors measure inflation net of the mix of business.
    """
    book = Book(spark, folder, study)
    measures_df = compute_feature_measures(book.features.filter("inc_loss > 0"))
    cells_df = (
        roll_up_to_terms(measures_df, book.periods, study, once=True)
        .filter("pol_pk IS NOT NULL")
        .transform(join_aggregate, book.terms(*attributes), "pol_pk")
        .groupBy(
            "cvg",
            *aliased_columns(accident_year=f"string({year_of_quarter('yyyyqt')})"),
            *attributes,
        )
        .agg(*aliased_columns(features="sum(rpt_cnt)", loss="sum(incurred)"))
    )
    cells_df = materialize(cells_df, "severity-cells")
    # A gamma fit of dollars per claim is equivalent to a Poisson fit of claims per dollar.
    inverse_factors = fit_factors(
        cells_df, ["accident_year", *attributes], "features", "loss", model_column="cvg"
    )
    factors_df = build_factor_table(cells_df, inverse_factors, features="sum(features)")
    return factors_df.withColumn("factor", 1 / factors_df["factor"])


def minimum_bias_relativities(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Fit territory, tier and experience factors that balance fitted and actual loss for every attribute value.

    This is equivalent to fitting a Poisson model. A negligible penalty keeps the log factor finite
    for values with no loss. Each set of factors is rebased to an exposure-weighted average of 1.
    """
    factor_cols = {
        "terr": "terr_factor",
        "undwrtg_tier": "tier_factor",
        "max_exp": "exp_factor",
    }
    book = Book(spark, folder, study.without_onlevel())
    loss_expr = from_units(
        f"greatest(sum({coverage_total_expr('cents_loss', study)}), 0)", 2
    )
    exposed_df = book.experience_with(*factor_cols).filter("ticks_ee_pd > 0")
    cells_df = materialize(
        publish(
            exposed_df.groupBy(*factor_cols).agg(
                *aliased_columns(ticks_ee="sum(ticks_ee_pd)", loss=loss_expr)
            )
        ),
        "bias-cells",
    )

    total_loss = cells_df.selectExpr("double(sum(loss))").first()[0] or 0.0
    factors = fit_factors(
        cells_df,
        list(factor_cols),
        "loss",
        "ee",
        penalty=total_loss * 1e-7,
        tolerance=1e-3,
    )
    scored_df = factors.score(cells_df).withColumnsRenamed(
        {f"{name}_factor": column for name, column in factor_cols.items()}
    )

    relative_exposure = " * ".join(["ee", *factor_cols.values()])
    weighted_avg_exprs = {
        column: f"coalesce(sum(ee * {column}) / sum(ee), 1)"
        for column in factor_cols.values()
    }
    base_rate_expr = " * ".join(
        [
            f"coalesce(sum(loss) / sum({relative_exposure}), 0)",
            *weighted_avg_exprs.values(),
        ]
    )
    scale = scored_df.agg(
        *aliased_columns(weighted_avg_exprs, base_rate=base_rate_expr)
    ).first()
    rebased_exprs = {
        column: f"{column} / {literal(scale[column])}"
        for column in factor_cols.values()
    }
    return scored_df.selectExpr(
        *cells_df.columns,
        *aliased_sql(base_rate=literal(scale["base_rate"]), **rebased_exprs),
    ).selectExpr("*", *aliased_sql(fitted_loss=f"base_rate * {relative_exposure}"))
