"""Pivot, unpivot and union helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ratewright.functions.expressions import aliased_columns, literal, aliased_sql


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def wide_column_names(measures: Sequence[str], categories: Sequence[str]) -> list[str]:
    """Return the column names of a wide table, ordered by category and then by measure."""
    return [
        f"{measure}_{category.lower()}"
        for category in categories
        for measure in measures
    ]


def sum_by_bucket(
    df: DataFrame, keys: Sequence[str], amount: str, buckets: Mapping[str, str]
) -> DataFrame:
    """Sum `amount` per key into one column per bucket. `buckets` maps output names to SQL conditions.

    A row may fall in several buckets or in none. An empty bucket sums to zero.
    """
    amounts = df.selectExpr("*", *aliased_sql(_amount=f"coalesce({amount}, 0)"))
    sum_exprs = {
        name: f"sum(if({condition}, _amount, 0))" for name, condition in buckets.items()
    }
    return amounts.groupBy(*keys).agg(*aliased_columns(sum_exprs))


def pivot_categories(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    categories: Sequence[str],
    category_column: str = "cvg",
    aggregate: str = "max",
) -> DataFrame:
    """Pivot to one row per key with a `<measure>_<category>` column for each listed category.

    Values of unlisted categories are ignored, but their keys are kept. This takes one shuffle, whereas
    `GroupedData.pivot` takes two.
    """
    agg_exprs = [
        f"{aggregate}(if({category_column} = {literal(category)}, {measure}, NULL))"
        for category in categories
        for measure in measures
    ]
    return df.groupBy(*keys).agg(
        *aliased_columns(dict(zip(wide_column_names(measures, categories), agg_exprs)))
    )


def unpivot_categories(
    df: DataFrame,
    measures: Sequence[str],
    categories: Sequence[str],
    category_column: str = "cvg",
) -> DataFrame:
    """Unpivot to one row per input row and category, without a shuffle. The inverse of `pivot_categories`."""
    value_columns = set(wide_column_names(measures, categories))
    id_columns = [f"`{column}`" for column in df.columns if column not in value_columns]
    stack_args = ", ".join(
        ", ".join(
            [
                literal(category),
                *(f"`{column}`" for column in wide_column_names(measures, [category])),
            ]
        )
        for category in categories
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(categories)}, {stack_args}) AS ({', '.join([category_column, *measures])})",
    )


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    value_exprs: Mapping[str | int, str],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot to one row per input row and label. `value_exprs` maps labels to expressions, which must share a type."""
    stack_args = ", ".join(
        f"{literal(label)}, {value}" for label, value in value_exprs.items()
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(value_exprs)}, {stack_args}) AS ({label_column}, {value_column})",
    )
