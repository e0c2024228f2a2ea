"""Diff two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratewright.functions.expressions import aliased_columns, literal, aliased_sql
from ratewright.operators.joins import key_join

# Size of the changed-key bitmap in 64-bit words. This caps the broadcast size.
BITMAP_WORDS = 1 << 20


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, with `old_<column>`, `new_<column>` and `change_type`.

    `change_type` is "added", "removed" or "changed". Both key and value comparisons are null-safe.
    """

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            *keys,
            *aliased_sql(
                {f"{side}_{column}": column for column in columns},
                **{f"_in_{side}": "true"},
            ),
        )

    joined_df = key_join(
        prefix_columns(old_df, "old"),
        prefix_columns(new_df, "new"),
        keys,
        "full",
        null_safe=True,
    )
    is_unchanged = " AND ".join(
        [
            "_in_old <=> _in_new",
            *(f"old_{column} <=> new_{column}" for column in columns),
        ]
    )
    change_type_expr = "CASE WHEN _in_old IS NULL THEN 'added' WHEN _in_new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        joined_df.filter(f"NOT ({is_unchanged})")
        .selectExpr("*", *aliased_sql(change_type=change_type_expr))
        .drop("_in_old", "_in_new")
    )


def prune_unchanged_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return both tables with most unchanged rows removed.

    A key is unchanged if it appears once per side with the same 64-bit hash over the columns of `new_df`.
    Only hashes are shuffled. All other keys are recorded in a bitmap that filters a second scan of each
    table. Unchanged keys that collide with them in the bitmap (false positives) are kept on both sides.
    """
    common_types = dict(old_df.select(*new_df.columns).union(new_df).dtypes)

    def build_hash_expr(columns: Sequence[str]) -> str:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        return f"xxhash64({', '.join(f'isnull({name}), CAST({name} AS {common_types[name]})' for name in columns)})"

    def hash_rows(df: DataFrame, side: int) -> DataFrame:
        return df.selectExpr(
            *aliased_sql(
                _key=build_hash_expr(keys),
                _row=build_hash_expr(new_df.columns),
                _side=literal(side),
            )
        )

    bit_position_exprs = aliased_sql(
        _word=f"pmod(shiftright(_key, 6), {BITMAP_WORDS})",
        _bit="shiftleft(1L, int(_key & 63))",
    )
    bitmap_df = (
        hash_rows(old_df, -1)
        .union(hash_rows(new_df, 1))
        .groupBy("_key")
        .agg(
            *aliased_columns(
                _equal="count(*) = 2 AND sum(_side) = 0 AND bit_xor(_row) = 0"
            )
        )
        .filter("NOT _equal")
        .selectExpr(*bit_position_exprs)
        .groupBy("_word")
        .agg(*aliased_columns(_bits="bit_or(_bit)"))
    )

    def filter_by_bitmap(df: DataFrame) -> DataFrame:
        hashed_df = df.selectExpr(
            "*", *aliased_sql(_key=build_hash_expr(keys))
        ).selectExpr("*", *bit_position_exprs)
        filtered_df = key_join(
            hashed_df,
            F.broadcast(bitmap_df),
            ["_word"],
            "left_semi",
            condition="(_bits & _bit) != 0",
        )
        return filtered_df.drop("_key", "_word", "_bit")

    return [filter_by_bitmap(old_df), filter_by_bitmap(new_df)]


def diff_cells(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    tolerance: float | Mapping[str, float] = 0.0,
) -> DataFrame:
    """Return one row per differing cell, plus one with a null `column_name` per added, removed or duplicate key.

    Compares every column of `new_df`. Numeric values may differ by `tolerance`, set globally or per
    column; `difference` is new minus old. Keys duplicated on either side are reported as "repeated", with
    row counts instead of cell values. Each input is scanned twice, so both should be cheap to read.
    """
    old_df, new_df = prune_unchanged_rows(old_df, new_df, keys)
    value_fields = [field for field in new_df.schema if field.name not in keys]
    value_cols = [field.name for field in value_fields]
    tolerances = (
        tolerance
        if isinstance(tolerance, Mapping)
        else dict.fromkeys(value_cols, tolerance)
    )

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        agg_exprs = aliased_columns(
            _rows="count(*)", _cells=f"min(struct({', '.join(value_cols)}))"
        )
        return df.groupBy(*keys).agg(*agg_exprs).select(*keys, "_rows", "_cells.*")

    def build_diff_struct(label_expr: str, name: str, diff_expr: str) -> str:
        return (
            f"struct({label_expr} AS column_name, string(old_{name}) AS old_value, "
            f"string(new_{name}) AS new_value, double({diff_expr}) AS difference)"
        )

    cell_exprs = []
    for name, field in zip(value_cols, value_fields):
        diff_expr = (
            f"new_{name} - old_{name}"
            if isinstance(field.dataType, NumericType)
            else "double(NULL)"
        )
        values_match = f"old_{name} <=> new_{name} OR abs({diff_expr}) <= {literal(float(tolerances.get(name, 0)))}"
        cell_exprs.append(
            f"if({values_match}, NULL, {build_diff_struct(literal(name), name, diff_expr)})"
        )
    count_diff_expr = build_diff_struct(
        "string(NULL)", "_rows", "coalesce(new__rows, 0) - coalesce(old__rows, 0)"
    )
    diff_array_expr = (
        f"CASE change_type WHEN 'changed' THEN array_compact(array({', '.join(cell_exprs)})) "
        f"WHEN 'repeated' THEN array({count_diff_expr}) ELSE array(NULL) END"
    )
    # `_mark` differs between sides only for duplicate keys, so they are reported even when their values match.
    duplicate_markers = ((old_df, F.expr("_rows > 1")), (new_df, F.lit(False)))
    deduped_dfs = [
        deduplicate_with_counts(df).withColumn("_mark", marker)
        for df, marker in duplicate_markers
    ]
    diff_df = diff_rows(*deduped_dfs, keys, [*value_cols, "_rows", "_mark"])
    diff_df = diff_df.withColumn(
        "change_type",
        F.expr("if(greatest(old__rows, new__rows) > 1, 'repeated', change_type)"),
    )
    return diff_df.selectExpr(*keys, "change_type", f"inline({diff_array_expr})")
