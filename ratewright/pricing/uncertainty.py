"""Standard errors and confidence intervals for loss ratios."""

from __future__ import annotations

from math import comb
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.dates import year_of_quarter
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    aliased_sql,
)
from ratewright.operators.reshape import unpivot_categories, wide_column_names
from ratewright.plans.book import Book
from ratewright.study import STUDY, Study


def _round_significant(expr: str, digits: int) -> str:
    return f"double(format_string('%.{digits - 1}e', {expr}))"


def loss_ratio_intervals(
    spark: SparkSession, folder: str, study: Study = STUDY, confidence: float = 0.90
) -> DataFrame:
    """Return the loss ratio, standard error and confidence interval for each coverage and accident year.

    Approximates a bootstrap over policy terms without resampling. The variance and skewness of the
    linearized ratio come from the term residuals, loss - loss_ratio * premium, using sums computed
    in one pass. A Cornish-Fisher correction shifts the bounds toward the long tail.
    """
    book = Book(spark, folder, study.without_onlevel())
    measures = ("cents_loss", "ep")
    term_years_df = book.experience.groupBy(
        "pol_pk", *aliased_columns(accident_year=year_of_quarter("yyyyqt"))
    ).agg(
        *aliased_columns(
            apply_template("sum({})", wide_column_names(measures, study.coverages))
        )
    )
    observations_df = (
        unpivot_categories(term_years_df, measures, study.coverages)
        .filter("ep > 0")
        .selectExpr("*", *aliased_sql(loss="cents_loss / 100"))
    )

    moment_exprs = {
        f"sum_{n}_{k}": f"sum({' * '.join(['loss'] * (n - k) + ['ep'] * k)})"
        for n in (2, 3)
        for k in range(n + 1)
    }
    moments_df = observations_df.groupBy("cvg", "accident_year").agg(
        *aliased_columns(
            moment_exprs,
            terms="count(*)",
            premium="sum(ep)",
            loss_ratio="sum(cents_loss) / 100 / sum(ep)",
        )
    )

    def residual_power_sum(n: int) -> str:
        return " + ".join(
            f"{comb(n, k)} * pow(-loss_ratio, {k}) * sum_{n}_{k}" for k in range(n + 1)
        )

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    skewness_expr = f"least(greatest(coalesce(try_divide({residual_power_sum(3)}, pow(spread, 3)), 0), -1), 1)"
    bound_exprs = {
        name: f"loss_ratio + std_error * ({literal(z_score)} + skew * {literal((z * z - 1) / 6)})"
        for name, z_score in (("lower_bound", -z), ("upper_bound", z))
    }
    # Round off floating-point noise from the summation order so that results are reproducible.
    rounded_exprs = {
        "loss_ratio": _round_significant("loss_ratio", 12),
        **{
            name: _round_significant(estimate, 8)
            for name, estimate in {"std_error": "std_error", **bound_exprs}.items()
        },
    }
    return (
        moments_df.selectExpr(
            "*",
            *aliased_sql(
                spread=f"if(terms > 1, sqrt(greatest({residual_power_sum(2)}, 0)), 0)"
            ),
        )
        .selectExpr("*", *aliased_sql(std_error="spread / premium", skew=skewness_expr))
        .selectExpr("cvg", "accident_year", "terms", *aliased_sql(rounded_exprs))
    )
