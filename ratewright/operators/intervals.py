"""Operators on half-open date intervals (start inclusive, end exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    aliased_sql,
)
from ratewright.operators.joins import salted_join

BUCKET_DAYS = 128


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    day: str,
    start: str,
    end: str,
    *,
    span: tuple[date, date],
    how: str = "inner",
    spread: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each point to every interval that has the same keys and contains its `day`.

    Dates are bucketed and the bucket is added to the join key, so each point is compared only with
    nearby intervals and hot keys are distributed across tasks. Dates outside `span` are clamped to the
    first or last bucket, which keeps the result exact and open-ended intervals cheap.

    Args:
        span: First and last date of the range that contains most points.
        how: "inner"; "left" to keep unmatched points; or "right" to add a null-padded row for each
            interval bucket with no matching point, intended for callers that aggregate afterwards.
        spread: Point columns used to salt hot buckets. If empty, the points must be pre-aggregated
            to a few rows per key and day, and the intervals in hot buckets are salted instead.
        census: Cheaper proxy for `points`, used to detect hot buckets. See `salted_join`.
    """
    first_day, last_day = span

    def build_bucket_expr(column: str) -> str:
        return f"int(greatest(least(datediff({column}, {literal(first_day)}), {(last_day - first_day).days}), 0) div {BUCKET_DAYS})"

    bucketed_points = points.selectExpr(
        "*", *aliased_sql(_bucket=build_bucket_expr(day))
    )
    bucketed_intervals = intervals.filter(f"{start} < {end}").selectExpr(
        "*",
        *aliased_sql(
            _bucket=f"explode(sequence({build_bucket_expr(start)}, {build_bucket_expr(f'date_sub({end}, 1)')}))"
        ),
    )
    join_keys = [*keys, "_bucket"]
    in_interval = f"{day} >= {start} AND {day} < {end}"
    if spread or how == "left":
        census = (
            bucketed_points
            if census is None
            else census.selectExpr(*keys, *aliased_sql(_bucket=build_bucket_expr(day)))
        )
        joined_df = salted_join(
            bucketed_points,
            bucketed_intervals,
            join_keys,
            how,
            condition=in_interval,
            spread=spread or [day],
            census=census,
        )
    else:
        swapped_how = "left" if how == "right" else how
        joined_df = salted_join(
            bucketed_intervals,
            bucketed_points,
            join_keys,
            swapped_how,
            condition=in_interval,
            spread=intervals.columns,
        )
    return joined_df.select(*dict.fromkeys([*points.columns, *intervals.columns]))


def assign_interval_groups(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Assign each key and start date to a group of overlapping or adjacent intervals (gaps and islands).

    Returns the keys, `start`, `end` (the latest end among intervals starting that day), `spell_no` (the
    1-based group number) and `gap_days` (days since the previous group, set only on a group's first day).
    Intervals are pre-aggregated to one row per day, so the date range bounds each window partition.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start}"
    return (
        df.groupBy(*keys, start)
        .agg(*aliased_columns(apply_template("max({})", [end])))
        .selectExpr(
            "*",
            *aliased_sql(
                _reach=f"max({end}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            ),
        )
        .selectExpr(
            *keys,
            start,
            end,
            *aliased_sql(
                spell_no=f"int(sum(if({start} <= _reach, 0, 1)) OVER ({window_spec}))",
                gap_days=f"if({start} > _reach, datediff({start}, _reach), NULL)",
            ),
        )
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals into disjoint intervals."""
    interval_groups = assign_interval_groups(df, keys, start, end).groupBy(
        *keys, "spell_no"
    )
    return interval_groups.agg(
        *aliased_columns({start: f"min({start})", end: f"max({end})"})
    )


def explode_interval_boundaries(
    df: DataFrame, start: str, end: str, day: str
) -> DataFrame:
    """Return two rows per interval, with `step` +1 on the `day` it starts and -1 on the day it ends.

    A running sum of `step` counts the active intervals on each day without joining days to intervals.
    """
    return df.selectExpr("*", f"stack(2, {start}, 1, {end}, -1) AS ({day}, step)")
