"""Frequency, severity and loss ratio breakdowns for rate reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import from_units, money_sum, publish
from ratewright.functions.dates import index_of_quarter, quarter_id, year_of_quarter
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
    ratio,
)
from ratewright.operators.joins import join_aggregate
from ratewright.operators.reshape import (
    unpivot_categories,
    unpivot_columns,
    wide_column_names,
)
from ratewright.plans.attributes import ATTRIBUTES
from ratewright.plans.book import Book
from ratewright.plans.quarterly import coverage_total_expr, sum_by_coverage
from ratewright.study import STUDY, Study

# Claim count needed for observed frequency to be within 5% of its true value with 90% probability.
FULL_CREDIBILITY_CLAIMS = 1082

RATIOS = {
    "frequency": ("rptxcwop", "ee"),
    "severity": ("loss", "rptxcwop"),
    "pure_premium": ("loss", "ee"),
    "loss_ratio": ("loss", "ep"),
    "onlevel_loss_ratio": ("loss", "olep"),
    "onlevel_factor": ("olep", "ep"),
}


def with_ratios(totals: DataFrame, *names: str) -> DataFrame:
    return totals.selectExpr(
        "*", *aliased_sql({name: ratio(*RATIOS[name]) for name in names})
    )


def pooled_ratio(name: str, partition_by: str) -> str:
    """Return SQL for one of the `RATIOS`, pooled over aggregated rows that share the `partition_by` columns."""
    return ratio(
        *(
            f"sum({column}) OVER (PARTITION BY {partition_by})"
            for column in RATIOS[name]
        )
    )


def loss_ratio_by_quarter(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return the book's totals and all `RATIOS` per accident quarter and coverage."""
    return with_ratios(Book(spark, folder, study).quarter_totals, *RATIOS)


def one_way_relativities(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Compute frequency and loss ratio for each level of each rating attribute, relative to the whole book."""
    book = Book(spark, folder, study.without_onlevel())
    measures = ("ticks_ee", "ep", "cents_loss", "rptxcwop")
    measure_cols = wide_column_names(measures, study.coverages)
    # Aggregate across quarters first, so attributes are unpivoted once per term instead of once per quarter.
    terms = book.experience.groupBy("pol_pk").agg(
        *aliased_columns(apply_template("sum({})", measure_cols))
    )
    enriched = join_aggregate(terms, book.terms(*ATTRIBUTES), "pol_pk")
    levels = unpivot_columns(
        enriched,
        measure_cols,
        apply_template("string({})", ATTRIBUTES),
        "attribute",
        "attribute_value",
    )
    totals = sum_by_coverage(levels, ["attribute", "attribute_value"], measures, study)
    ratio_names = ("frequency", "loss_ratio")
    relativities = {
        f"{name}_relativity": ratio(name, pooled_ratio(name, "attribute, cvg"))
        for name in ratio_names
    }
    return with_ratios(totals, *ratio_names).selectExpr("*", *aliased_sql(relativities))


def loss_ratio_cube(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Aggregate premium, loss and exact term counts by year, coverage, tier and territory, with all subtotals.

    `rolled_up` is a bitmask of those four dimensions, in order, with a bit set for each one rolled up.
    A term has one tier and one territory, so term counts are additive across both. Only year and coverage
    are rolled up per term; the cube itself then needs only plain sums over a small table.
    """
    book = Book(spark, folder, study.without_onlevel())
    amounts = ("ep", "cents_loss", "rpt_cnt")
    total_label = "ALL"
    categories = (*study.coverages, total_label)
    term_years = (
        book.experience.selectExpr(
            "*",
            *aliased_sql(
                accident_year=f"explode(array({year_of_quarter('yyyyqt')}, NULL))"
            ),
        )
        .groupBy("pol_pk", "accident_year")
        .agg(
            *aliased_columns(
                apply_template(
                    "coalesce(sum({}), 0)",
                    wide_column_names(["ticks_ee", *amounts], study.coverages),
                )
            )
        )
        .selectExpr(
            "*",
            *aliased_sql(
                {
                    f"{measure}_all": coverage_total_expr(measure, study)
                    for measure in ("ticks_ee", *amounts)
                }
            ),
        )
        .transform(join_aggregate, book.terms("undwrtg_tier", "terr"), "pol_pk")
    )
    exposed_term_counts = {
        f"terms_{name.lower()}": f"count_if(pol_pk IS NOT NULL AND ticks_ee_{name.lower()} > 0)"
        for name in categories
    }
    cells = term_years.groupBy("accident_year", "undwrtg_tier", "terr").agg(
        *aliased_columns(
            {
                **exposed_term_counts,
                **apply_template("sum({})", wide_column_names(amounts, categories)),
            }
        )
    )
    base_keys = ["accident_year", "cvg"]
    grouping_sets = [
        [*base_keys, *extra_keys]
        for extra_keys in ([], ["terr"], ["undwrtg_tier"], ["undwrtg_tier", "terr"])
    ]
    cube = (
        unpivot_categories(cells, ["terms", *amounts], categories)
        .replace({total_label: None}, subset=["cvg"])
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            *aliased_columns(
                apply_template("sum({})", ["terms", *amounts]), totalled="grouping_id()"
            )
        )
    )
    rolled_up = (
        "int(if(accident_year IS NULL, 8, 0) + if(cvg IS NULL, 4, 0) + totalled)"
    )
    return with_ratios(
        publish(
            cube.selectExpr(*aliased_sql(rolled_up=rolled_up), "*").drop("totalled")
        ),
        "loss_ratio",
    )


def rolling_year_trend(
    spark: SparkSession, folder: str, study: Study = STUDY, fit_quarters: int = 12
) -> DataFrame:
    """Compute rolling-year frequency and pure premium per coverage and territory, with an exponential trend.

    The trend is fitted to the last `fit_quarters` pure premium values, and is null unless all are positive.
    """
    book = Book(spark, folder, study.without_onlevel())
    quarterly_totals = sum_by_coverage(
        book.experience_with("terr"),
        ["terr", "yyyyqt"],
        ["ticks_ee", "rptxcwop", "cents_loss"],
        study,
    )
    quarter_indexes = study.quarter_indexes
    in_rolling_year = f"point - {index_of_quarter('yyyyqt')} BETWEEN 0 AND 3"
    # Explode each quarter across all period ends, so rolling years with no data still get a row.
    rolling_totals = (
        quarterly_totals.selectExpr(
            "*",
            *aliased_sql(
                point=f"explode(sequence({quarter_indexes[0]}, {quarter_indexes[-1]}))"
            ),
        )
        .filter(f"point >= {quarter_indexes[0] + 3}")
        .groupBy("cvg", "terr", "point")
        .agg(
            *aliased_columns(
                yyyyqt=quarter_id("point"),
                ee=f"CAST(coalesce(sum(if({in_rolling_year}, ee, NULL)), 0) AS DECIMAL(18, 4))",
                rptxcwop=f"sum(if({in_rolling_year}, rptxcwop, 0))",
                loss=money_sum(f"if({in_rolling_year}, loss, NULL)"),
            )
        )
    )
    fit_window = f"OVER (PARTITION BY cvg, terr ORDER BY point ROWS {fit_quarters - 1} PRECEDING)"
    slope = f"regr_slope(ln(pure_premium), point) {fit_window}"
    trend = f"if(count_if(pure_premium > 0) {fit_window} = {fit_quarters}, exp(4 * {slope}), NULL)"
    return (
        with_ratios(rolling_totals, "frequency", "pure_premium")
        .selectExpr("*", *aliased_sql(annual_trend_factor=trend))
        .drop("point")
    )


def agency_scorecard(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Return policy count, premium share and loss ratio per agency and accident year, ranked worst first."""
    book = Book(spark, folder, study.without_onlevel())
    agencies = (
        book.experience_with("agency", "pol_num")
        .groupBy("accident_year", "agency")
        .agg(
            *aliased_columns(
                policies="count(DISTINCT pol_num)",
                ep=f"sum({coverage_total_expr('ep', study)})",
                loss=from_units(f"sum({coverage_total_expr('cents_loss', study)})", 2),
            )
        )
    )
    year_partition = "PARTITION BY accident_year"
    agency_ratios = agencies.selectExpr(
        "*",
        *aliased_sql(
            ep_share=ratio("ep", f"sum(ep) OVER ({year_partition})"),
            loss_ratio=ratio("loss", "if(ep > 0, ep, NULL)"),
        ),
    )
    rank = f"if(loss_ratio IS NULL, NULL, rank() OVER ({year_partition} ORDER BY loss_ratio DESC NULLS LAST))"
    return agency_ratios.selectExpr("*", *aliased_sql(loss_ratio_rank=rank))


def territory_credibility(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    full_credibility: int = FULL_CREDIBILITY_CLAIMS,
) -> DataFrame:
    """Credibility-weight each zip code's pure premium with its territory's, and each territory's with the book's.

    Each level uses square-root credibility based on its paid claim count.
    """
    book = Book(spark, folder, study.without_onlevel())
    geo_keys = ("terr", "grgng_zip_cd")
    zip_totals = sum_by_coverage(
        book.experience_with(*geo_keys),
        geo_keys,
        ["ticks_ee", "rptxcwop", "cents_loss"],
        study,
        exposed_only=True,
    )

    def credibility_expr(claim_count: str) -> str:
        return f"least(sqrt({claim_count} / {full_credibility}), 1)"

    def blend_expr(weight: str, observed: str, complement: str) -> str:
        return f"{weight} * {observed} + (1 - {weight}) * {complement}"

    territory_pure_premium = blend_expr(
        credibility_expr("sum(rptxcwop) OVER (PARTITION BY cvg, terr)"),
        pooled_ratio("pure_premium", "cvg, terr"),
        pooled_ratio("pure_premium", "cvg"),
    )
    with_credibility = zip_totals.selectExpr(
        "cvg",
        *geo_keys,
        "ee",
        "rptxcwop",
        "loss",
        *aliased_sql(
            credibility=credibility_expr("rptxcwop"),
            territory_pure_premium=territory_pure_premium,
        ),
    )
    return with_credibility.selectExpr(
        "*",
        *aliased_sql(
            blended_pure_premium=blend_expr(
                "credibility", ratio("loss", "ee"), "territory_pure_premium"
            )
        ),
    )
