"""Build calendar tables and split periods at quarter boundaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.dates import quarter_id, quarter_index, quarter_start
from ratewright.functions.expressions import literal, aliased_sql


def _quarter_column_exprs(index_expr: str) -> dict[str, str]:
    return {
        "yyyy": f"int({index_expr} div 4)",
        "yyyyqt": quarter_id(index_expr),
        "fstday": quarter_start(index_expr),
        "lstday": quarter_start(f"{index_expr} + 1"),
    }


def quarter_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Return one row per quarter of the given years, with `yyyy`, `yyyyqt`, `fstday` and `lstday` (exclusive)."""
    quarters = spark.range(first_year * 4, (last_year + 1) * 4, numPartitions=1)
    return quarters.selectExpr(*aliased_sql(_quarter_column_exprs("int(id)")))


def build_day_calendar(
    spark: SparkSession, since: date, until: date, date_col: str
) -> DataFrame:
    """Return one row per day from `since` (inclusive) to `until` (exclusive)."""
    days = spark.range((until - since).days, numPartitions=1)
    return days.selectExpr(
        *aliased_sql({date_col: f"date_add({literal(since)}, int(id))"})
    )


def split_by_quarter(
    df: DataFrame, start: str, end: str, since: date, until: date
) -> DataFrame:
    """Split each period into one row per overlapping quarter, clipped to [`since`, `until`).

    Adds the `quarter_calendar` columns, plus `stt_dt` and `slice_end_dt` for the part of the
    period within the quarter. End dates are exclusive. Quarters are exploded per row, which avoids
    a calendar join and a shuffle, and also works on streaming DataFrames.
    """
    clipped_start = f"greatest({start}, {literal(since)})"
    clipped_end = f"least({end}, {literal(until)})"
    quarters_expr = f"sequence({quarter_index(clipped_start)}, {quarter_index(f'date_sub({clipped_end}, 1)')})"
    return (
        df.filter(
            f"{start} < {end} AND {start} < {literal(until)} AND {end} > {literal(since)}"
        )
        .selectExpr("*", *aliased_sql(_quarter=f"explode({quarters_expr})"))
        .selectExpr("*", *aliased_sql(_quarter_column_exprs("_quarter")))
        .selectExpr(
            "*",
            *aliased_sql(
                stt_dt=f"greatest({clipped_start}, fstday)",
                slice_end_dt=f"least({clipped_end}, lstday)",
            ),
        )
        .drop("_quarter")
    )
