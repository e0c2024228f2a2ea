"""Data profiling for the landed tables: column statistics, key integrity and unmapped codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright import codes
from ratewright.functions.amounts import from_units, source_cents
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    literals,
    aliased_sql,
    is_in,
)
from ratewright.operators.reshape import union_all, unpivot_columns
from ratewright.operators.sizing import reduce_by_key
from ratewright.plans.book import Book
from ratewright.sources import schemas
from ratewright.study import STUDY, Study

# Types profiled as integers, with SQL templates to convert each to an integer and back.
NUMERIC_CONVERSIONS = {
    "int": ("bigint({})", "{}"),
    "bigint": ("{}", "{}"),
    "date": ("bigint(unix_date({}))", "date_from_unix_date(int({}))"),
    schemas.MONEY: (source_cents("{}"), from_units("{}", 2)),
}
TIMESTAMP_SECONDS_LENGTH = len("2025-07-01 23:00:00")


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, exact distinct counts and min/max values for every column of the tables.

    Rows are counted by column and value in two shared shuffles, one for numbers and one for strings.
    Frequent values are aggregated map-side, and each column's values are distributed across tasks.
    """
    columns = [(table, *field) for table, df in tables.items() for field in df.dtypes]

    def compute_stats(numeric: bool, **extra_aggs: str) -> DataFrame:
        exprs_by_table: dict[str, dict[int, str]] = {}
        for position, (table, column, data_type) in enumerate(columns):
            if (data_type in NUMERIC_CONVERSIONS) == numeric:
                template = (
                    NUMERIC_CONVERSIONS[data_type][0] if numeric else "string({})"
                )
                exprs_by_table.setdefault(table, {})[position] = template.format(column)
        unpivoted = union_all(
            unpivot_columns(tables[table], [], exprs, "position", "value")
            for table, exprs in exprs_by_table.items()
        )
        count_aggs = {
            "row_count": "sum(count)",
            "null_count": "sum(if(value IS NULL, count, 0))",
            "distinct_count": "count(value)",
        }
        return (
            unpivoted.groupBy("position", "value")
            .count()
            .groupBy("position")
            .agg(*aliased_columns(count_aggs, **extra_aggs))
        )

    def format_stat(stat: str) -> str:
        branches = [
            f"WHEN {literal(data_type)} THEN string({decode_template.format(f'{stat}_number')})"
            for data_type, (_, decode_template) in NUMERIC_CONVERSIONS.items()
        ]
        timestamp_branch = (
            f"WHEN 'timestamp_ntz' THEN left({stat}_text, {TIMESTAMP_SECONDS_LENGTH})"
        )
        return f"CASE data_type {' '.join(branches)} {timestamp_branch} ELSE {stat}_text END"

    numeric_stats = compute_stats(
        True, min_number="min(value)", max_number="max(value)"
    )
    string_stats = compute_stats(
        False,
        min_text="min(value)",
        max_text="max(value)",
        max_length="max(length(value))",
        padded_count="sum(if(startswith(value, ' ') OR endswith(value, ' '), count, 0))",
    )
    column_metadata = pa.table(
        [range(len(columns)), *zip(*columns)],
        names=["position", "table_name", "column_name", "data_type"],
    )
    return (
        spark.createDataFrame(column_metadata)
        .join(union_all([numeric_stats, string_stats]), "position", "left")
        .selectExpr(
            "table_name",
            "column_name",
            *aliased_sql(
                {
                    metric: f"coalesce({metric}, 0)"
                    for metric in ("row_count", "null_count", "distinct_count")
                },
                min_value=format_stat("min"),
                max_value=format_stat("max"),
                max_length="if(data_type = 'string', max_length, NULL)",
                padded_count="if(data_type = 'string', coalesce(padded_count, 0), NULL)",
            ),
        )
    )


def source_profile(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Profile every column of every landed table."""
    book = Book(spark, folder, study)
    return profile_tables(
        spark, {name: book.table(name) for name in schemas.source_schemas(study)}
    )


def source_key_checks(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Count null, duplicate, orphaned and missing vehicle keys in each vehicle detail table.

    The detail and vehicle tables share one shuffle by key, then are aggregated by distinct row and by key.
    """
    book = Book(spark, folder, study)
    detail_tables = schemas.vehicle_detail_tables(study)
    vehicles = book.table(schemas.VEHICLE_TABLE).select("veh_unit_pk")
    indexed_tables = [
        book.table(name).withColumn("position", F.lit(position))
        for position, name in enumerate(detail_tables)
    ]
    # Rows from the vehicle table have a null position.
    unioned = union_all([*indexed_tables, vehicles.dropna()])

    def count_rows_per_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy("position", "veh_unit_pk")
            .agg(*aliased_columns(rows="sum(count)", distinct_rows="count(*)"))
            .selectExpr(
                "*",
                *aliased_sql(
                    known="max(if(position IS NULL, rows, NULL)) OVER (PARTITION BY veh_unit_pk)"
                ),
            )
        )

    metric_aggs = {
        "row_count": "sum(rows)",
        "null_keys": "sum(rows) FILTER (WHERE veh_unit_pk IS NULL)",
        "repeated_keys": "count_if(veh_unit_pk IS NOT NULL AND rows > 1)",
        "max_rows_per_key": "max(rows) FILTER (WHERE veh_unit_pk IS NOT NULL)",
        "duplicate_rows": "sum(rows - distinct_rows)",
        "orphan_rows": "sum(rows) FILTER (WHERE veh_unit_pk IS NOT NULL AND known IS NULL)",
    }
    totals = (
        reduce_by_key(unioned, "veh_unit_pk", count_rows_per_key, fan_out=3)
        .groupBy("position")
        .agg(*aliased_columns(metric_aggs, present="sum(known)"))
    )
    tables = vehicles.agg(*aliased_columns(vehicles="count(*)")).selectExpr(
        "vehicles",
        f"posexplode(array({literals(detail_tables)})) AS (position, table_name)",
    )
    return tables.join(totals, "position", "left").selectExpr(
        "table_name",
        *aliased_sql(
            apply_template("coalesce({}, 0)", metric_aggs),
            missing_vehicles="vehicles - coalesce(present, 0)",
        ),
    )


def get_known_codes(study: Study) -> dict[str, dict[str, Sequence[str]]]:
    """Return the codes defined in the lookup lists, by table and column."""

    def flatten_codes(code_groups: Mapping[str, Sequence[str]]) -> list[str]:
        return list(chain.from_iterable(code_groups.values()))

    return {
        schemas.VEHICLE_TABLE: {
            "lps_day_ct": flatten_codes(codes.LIMIT_BANDS),
            "pri_bi_lmt_cat": flatten_codes(codes.PRIOR_LIMIT_BANDS),
            "max_drv_exp_grp": flatten_codes(codes.EXPERIENCE_BANDS),
            "ho_lvl_typ": flatten_codes(codes.COMPANION_CLASSES),
        },
        schemas.COVERAGE_TABLE: {
            "cvg_cd": [*flatten_codes(study.premium_buckets), *codes.NON_PREMIUM_CODES]
        },
        schemas.CLAIMS_TABLE: {"co_cd": study.companies},
    }


def unmapped_codes(spark: SparkSession, folder: str, study: Study = STUDY) -> DataFrame:
    """Find source codes missing from the lookup lists, with the share of their table's rows affected."""
    book = Book(spark, folder, study)

    def unpivot_unmapped_codes(
        table: str, codes_by_column: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        unmapped_exprs = {
            column: f"if({is_in(column, known_codes)}, NULL, {column})"
            for column, known_codes in codes_by_column.items()
        }
        return unpivot_columns(
            book.table(table), [], unmapped_exprs, "column_name", "code"
        )

    unpivoted = union_all(
        unpivot_unmapped_codes(table, codes_by_column)
        for table, codes_by_column in get_known_codes(study).items()
    )
    code_counts = unpivoted.groupBy("column_name", "code").agg(
        *aliased_columns(row_count="count(*)")
    )
    table_counts = union_all(
        book.table(table)
        .agg(*aliased_columns(table_rows="count(*)"))
        .withColumn("column_name", F.explode(F.lit(list(codes_by_column))))
        for table, codes_by_column in get_known_codes(study).items()
    )
    # `table_counts` has one row per checked column, so it is small enough to broadcast.
    unmapped = code_counts.filter("code IS NOT NULL").join(
        F.broadcast(table_counts), "column_name"
    )
    return unmapped.selectExpr(
        "column_name",
        "code",
        "row_count",
        *aliased_sql(row_share="row_count / table_rows"),
    )
