"""Full-term, annualized and on-level premium per vehicle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright import codes
from ratewright.functions.amounts import annualize, residual, source_cents
from ratewright.functions.expressions import apply_template, literal, aliased_sql, is_in
from ratewright.operators.joins import join_aggregate
from ratewright.operators.reshape import sum_by_bucket, union_all, wide_column_names
from ratewright.study import OnLevelTable, Study

IS_PREMIUM_BEARING = "cntrbt_to_prmm_flg = 'Y'"
IS_IN_TOTAL_PREMIUM = f"NOT {is_in('cvg_cd', codes.NON_PREMIUM_CODES)}"


def sum_full_term_premium(coverages: DataFrame, study: Study) -> DataFrame:
    """Sum full-term premium per vehicle, by bucket and in total, over premium-bearing rows."""
    conditions = {
        name.lower(): is_in("cvg_cd", coverage_codes)
        for name, coverage_codes in study.premium_buckets.items()
    }
    conditions["total"] = IS_IN_TOTAL_PREMIUM
    return sum_by_bucket(
        coverages.filter(IS_PREMIUM_BEARING),
        ["veh_unit_pk"],
        source_cents("full_term_prmm_total"),
        {f"cents_ft_prmm_{part}": condition for part, condition in conditions.items()},
    )


def union_onlevel_tables(tables: Mapping[OnLevelTable, DataFrame]) -> DataFrame:
    """Union all on-level tables, with each table's tag in `cvg` and its target bucket in `part`."""
    return union_all(
        df.selectExpr(
            "veh_unit_pk",
            f"{literal(table.tag)} AS cvg",
            f"{literal(table.coverage.lower())} AS part",
            f"coalesce({source_cents(table.amount)}, 0) AS cents_ol_prmm",
        )
        for table, df in tables.items()
    )


def sum_onlevel_premium(onlevel_rows: DataFrame, study: Study) -> DataFrame:
    """Sum on-level premium per vehicle into one column per coverage, using a single shuffle for all tables."""
    buckets = study.buckets_in(codes.COVERAGES)
    conditions = {
        f"cents_olep_{part}": f"part = {literal(part)}" for part in [*buckets, "total"]
    }
    other_expr = residual(
        "cents_olep_total", (f"cents_olep_{part}" for part in buckets)
    )
    null_columns = {
        f"cents_olep_{part}": F.lit(None).cast("long") for part in study.unrated_buckets
    }
    totals = sum_by_bucket(
        onlevel_rows, ["veh_unit_pk"], "cents_ol_prmm", conditions
    ).withColumns(null_columns)
    return totals.selectExpr("*", *aliased_sql(cents_olep_other=other_expr))


def with_annual_premium(
    vehicles: DataFrame, full_term: DataFrame, study: Study
) -> DataFrame:
    """Add full-term premium (zero if missing) and annualized premium in dollars as `anul_prmm_*`.

    The annual premium for OTHER is the total minus the buckets, rounded to whole dollars.
    """
    full_term_columns = {
        part: f"cents_ft_prmm_{part}" for part in [*study.buckets_in(()), "total"]
    }
    annual_exprs = {
        f"anul_prmm_{part}": annualize(column, "pol_term")
        for part, column in full_term_columns.items()
    }
    other_expr = residual(
        "anul_prmm_total",
        (f"anul_prmm_{part}" for part in study.buckets_in(codes.RESIDUAL_ORDER)),
    )
    return (
        join_aggregate(vehicles, full_term, "veh_unit_pk")
        .withColumns(
            {
                column: F.expr(f"coalesce({column}, 0)")
                for column in full_term_columns.values()
            }
        )
        .selectExpr("*", *aliased_sql(annual_exprs))
        .selectExpr("*", *aliased_sql(anul_prmm_other=f"round({other_expr})"))
    )


def with_additive_measures(vehicles: DataFrame, study: Study) -> DataFrame:
    """Add measures that can be summed across vehicles in the same earning period.

    These vehicles all earn the same exposure, so it is applied after aggregation, once per period
    instead of once per vehicle. Each measure is weighted by `copies`: `insured_*` counts vehicles with
    positive premium for the coverage; `annual_*` and `cents_onlevel_*` hold annual and on-level premium.
    """
    measure_exprs = {}
    for part in study.premium_parts:
        measure_exprs[f"insured_{part}"] = f"if(anul_prmm_{part} > 0, copies, 0)"
        measure_exprs[f"annual_{part}"] = f"anul_prmm_{part} * copies"
        if study.onlevel_tables:
            measure_exprs[f"cents_onlevel_{part}"] = f"cents_olep_{part} * copies"
    return vehicles.selectExpr("*", *aliased_sql(measure_exprs))


def period_sum_exprs(parts: Sequence[str], study: Study) -> dict[str, str]:
    """Return expressions that sum `copies` and the `with_additive_measures` columns for the given coverages."""
    measures = [
        "insured",
        "annual",
        *(["cents_onlevel"] if study.onlevel_tables else []),
    ]
    return apply_template("sum({})", ["copies", *wide_column_names(measures, parts)])
