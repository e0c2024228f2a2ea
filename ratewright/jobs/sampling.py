"""Sample all tables by policy, preserving referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
)
from ratewright.operators.joins import KeyFilter, join_aggregate
from ratewright.operators.reshape import union_all
from ratewright.parallel import run_concurrently
from ratewright.plans.book import Book
from ratewright.sources.schemas import (
    CLAIMS_TABLE,
    COVERAGE_TABLE,
    SALES_TABLE,
    VEHICLE_TABLE,
    vehicle_detail_tables,
)
from ratewright.sources.scratch import create_scratch_folder
from ratewright.sources.tables import write_table
from ratewright.study import STUDY, Study


def sample_policies(
    book: Book, output: str, share: float, seed: int
) -> dict[str, DataFrame]:
    """Write all rows for a random `share` of the policies to a landing folder and return its tables.

    Sampling hashes the policy number with the seed, so it is independent of policy size and row
    order. For a given seed, a smaller sample is a subset of a larger one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    is_sampled = f"pol_num IS NOT NULL AND shiftrightunsigned(xxhash64({int(seed)}L, pol_num), 11) < {int(share * 2**53)}L"
    vehicles = write_table(
        book.table(VEHICLE_TABLE).filter(is_sampled), output, VEHICLE_TABLE
    )

    sampled_dfs = book.details_of(KeyFilter(vehicles, ["veh_unit_pk"]))
    sampled_dfs[CLAIMS_TABLE] = KeyFilter(vehicles, ["pol_num"]).apply(
        book.table(CLAIMS_TABLE).filter(is_sampled)
    )
    tables = run_concurrently(
        book.spark,
        **{
            name: partial(write_table, df, output, name)
            for name, df in sampled_dfs.items()
        },
    )
    return {VEHICLE_TABLE: vehicles, **tables}


def consistent_policy_sample(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    share: float = 0.05,
    seed: int = 1,
) -> DataFrame:
    """Write a sample of complete policies and return row counts per policy."""
    tables = sample_policies(
        Book(spark, folder, study),
        output or create_scratch_folder(spark, "sample"),
        share,
        seed,
    )
    count_aliases = {COVERAGE_TABLE: "coverage_rows", SALES_TABLE: "source_rows"}
    details = union_all(
        tables[name].selectExpr(
            "veh_unit_pk", *aliased_sql({count_aliases.get(name, "premium_rows"): "1"})
        )
        for name in vehicle_detail_tables(study)
    )
    count_columns = details.columns[1:]
    counts_per_vehicle = details.groupBy("veh_unit_pk").agg(
        *aliased_columns(apply_template("count({})", count_columns))
    )
    vehicles = join_aggregate(tables[VEHICLE_TABLE], counts_per_vehicle, "veh_unit_pk")
    count_dfs = [
        vehicles.selectExpr("pol_num", *aliased_sql(vehicle_rows="1"), *count_columns),
        tables[CLAIMS_TABLE].selectExpr("pol_num", *aliased_sql(claim_rows="1")),
    ]
    count_exprs = apply_template(
        "coalesce(sum({}), 0)", ["vehicle_rows", *count_columns, "claim_rows"]
    )
    return union_all(count_dfs).groupBy("pol_num").agg(*aliased_columns(count_exprs))
