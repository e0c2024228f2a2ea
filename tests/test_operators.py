"""Tests comparing the generic operators with brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from ratewright.operators.calendar import quarter_calendar, split_by_quarter
from ratewright.operators.compare import diff_cells
from ratewright.operators.intervals import interval_join, merge_intervals
from ratewright.operators.joins import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    KeyFilter,
    key_join,
    repeat_rows,
    salted_join,
)
from ratewright.operators.ordered import with_next_row, with_running_total
from ratewright.operators.reshape import (
    sum_by_bucket,
    pivot_categories,
    unpivot_categories,
)
from tests.comparing import assert_same_rows, row_counts, make_dataframe


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(days=offset)


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.selectExpr("spark_partition_id() AS task").toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sum_by_bucket_allows_overlap_and_treats_nulls_as_zero(spark):
    df = make_dataframe(
        spark,
        "key int, code string, x int",
        [(1, "a", 2), (1, "b", 3), (1, None, 9), (None, "a", None)],
    )
    sums_df = sum_by_bucket(
        df, ["key"], "x", {"a": "code = 'a'", "not_c": "code != 'c'"}
    )
    assert row_counts(sums_df) == Counter([(1, 2, 5), (None, 0, 0)])


def test_pivot_takes_max_and_keeps_keys_with_unlisted_categories(spark):
    long_df = make_dataframe(
        spark,
        "key int, kind string, x int",
        [(1, "A", 2), (1, "A", 5), (2, "Z", 1), (None, "B", 4)],
    )
    wide_df = pivot_categories(long_df, ["key"], ["x"], ["A", "B"], "kind")
    assert wide_df.columns == ["key", "x_a", "x_b"]
    assert row_counts(wide_df) == Counter(
        [(1, 5, None), (2, None, None), (None, None, 4)]
    )


def test_unpivot_reverses_pivot(spark):
    rows = [
        (key, category, key * 2, None if key else 0.5)
        for key in range(3)
        for category in "AB"
    ]
    long_df = make_dataframe(spark, "key int, cvg string, x int, y double", rows)
    assert_same_rows(
        unpivot_categories(
            pivot_categories(long_df, ["key"], ["x", "y"], "AB"), ["x", "y"], "AB"
        ),
        long_df,
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, null_safe):
    skewed_df = spark.range(90).selectExpr(
        "id", "CASE WHEN id < 30 THEN 0 WHEN id < 50 THEN NULL ELSE id div 4 END AS key"
    )
    lookup_df = make_dataframe(
        spark,
        "key bigint, tag string",
        [(0, "a"), (0, "b"), (None, "n"), (13, "c"), (99, "unused")],
    )
    options = {"null_safe": null_safe, "condition": "id != 3"}
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how, spread=["id"], **options),
        key_join(skewed_df, lookup_df, ["key"], how, **options),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, configure
):
    configure(HOT_KEY_ROWS_SETTING, "50")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).selectExpr("id", "if(id < 4500, 0, id) AS key")
    counts_df = skewed_df.groupBy("key").count()
    assert largest_task_share(key_join(skewed_df, counts_df, ["key"])) > 0.5
    assert (
        largest_task_share(salted_join(skewed_df, counts_df, ["key"], spread=["id"]))
        < 0.25
    )


@pytest.mark.parametrize(("allowed_rows", "is_small"), [("3", True), ("2", False)])
def test_key_filter_broadcasts_only_within_row_limit(
    spark, as_if_large, configure, allowed_rows, is_small
):
    configure(BROADCAST_ROWS_SETTING, allowed_rows)
    key_filter = KeyFilter(
        make_dataframe(spark, "key bigint", [(1,), (1,), (None,)]),
        ["key"],
        null_safe=True,
    )
    filtered_df = key_filter.apply(
        spark.range(30).selectExpr("id", "nullif(id % 3, 0) AS key")
    )
    assert key_filter.is_small == is_small and row_counts(
        filtered_df.select("key")
    ) == {(1,): 10, (None,): 10}


def test_key_filter_and_interval_join_avoid_partition_skew(
    spark, as_if_large, configure
):
    configure(HOT_KEY_ROWS_SETTING, "50")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(0, 9000, numPartitions=32).selectExpr(
        "id", "id % 2 * id AS key"
    )
    filtered_df = KeyFilter(skewed_df.filter("key < 8000"), ["key"]).apply(
        skewed_df.select("key")
    )
    assert filtered_df.count() == 8500 and largest_task_share(filtered_df) < 0.15

    intervals_df = skewed_df.selectExpr(
        "*", "DATE '2020-01-01' AS opens", "DATE '2020-02-01' AS closes"
    )
    points_df = skewed_df.selectExpr("key", "DATE '2020-01-10' AS at").distinct()
    joined_df = interval_join(
        points_df,
        intervals_df,
        ["key"],
        "at",
        "opens",
        "closes",
        span=(day(0), day(600)),
    )
    assert joined_df.count() == 9000 and largest_task_share(joined_df) < 0.15


def test_repeat_rows_distributes_copies_across_partitions(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, "10")
    configure("spark.sql.adaptive.enabled", "false")
    counts = {1: 1, 2: 10, 3: 11, 4: 2005}
    repeated_df = repeat_rows(
        make_dataframe(spark, "key int, n bigint", counts.items()), "n", ["key"]
    )
    assert row_counts(repeated_df) == {(key,): n for key, n in counts.items()}
    assert largest_task_share(repeated_df) < 0.25


@pytest.mark.parametrize("spread", [(), ("point",)])
def test_interval_join_matches_each_pair_once_even_outside_span(
    spark, as_if_large, spread
):
    rng = random.Random(1)
    points = [
        (i, rng.choice([1, 1, 2, None]), day(rng.randrange(-300, 900)))
        for i in range(200)
    ] + [(200, 1, None)]
    starts = [(rng.choice([1, 2, None]), rng.randrange(-400, 900)) for _ in range(40)]
    intervals = [
        (key, day(start), day(start + rng.randrange(-20, 400))) for key, start in starts
    ]
    intervals += [
        (1, day(0), date(9999, 12, 31)),
        (1, None, day(50)),
        (1, points[0][2], points[1][2]),
    ]
    joined_df = interval_join(
        make_dataframe(spark, "point int, key int, at date", points),
        make_dataframe(spark, "key int, opens date, closes date", intervals),
        ["key"],
        "at",
        "opens",
        "closes",
        span=(day(0), day(600)),
        spread=spread,
    )
    assert row_counts(joined_df) == Counter(
        (point_id, key, point_date, start_date, end_date)
        for point_id, key, point_date in points
        for interval_key, start_date, end_date in intervals
        if key
        and point_date
        and start_date
        and key == interval_key
        and start_date <= point_date < end_date
    )


def test_merge_intervals_combines_adjacent_and_nested_intervals(spark):
    intervals = [
        (1, day(a), day(b))
        for a, b in [(0, 100), (10, 20), (50, 60), (100, 110), (111, 120), (111, 115)]
    ]
    merged_df = merge_intervals(
        make_dataframe(spark, "key int, opens date, closes date", intervals),
        ["key"],
        "opens",
        "closes",
    )
    assert row_counts(merged_df) == Counter(
        [(1, 1, day(0), day(110)), (1, 2, day(111), day(120))]
    )


def test_split_by_quarter_matches_calendar_overlaps(spark):
    periods = [
        (day(a), day(b))
        for a, b in [
            (0, 91),
            (91, 92),
            (-400, -1),
            (-30, 700),
            (60, 30),
            (5, 5),
            (500, 520),
        ]
    ]
    since, until = day(0), day(500)
    slices_df = split_by_quarter(
        make_dataframe(spark, "a date, b date", [*periods, (None, day(9))]),
        "a",
        "b",
        since,
        until,
    )
    quarters = quarter_calendar(spark, 2018, 2022).collect()
    overlaps = [
        (a, b, *q, max(a, since, q.fstday), min(b, until, q.lstday))
        for a, b in periods
        for q in quarters
    ]
    assert row_counts(slices_df) == Counter(
        row for row in overlaps if row[-2] < row[-1]
    )


def test_blockwise_running_total_matches_window_sum(spark):
    df = spark.range(400).selectExpr(
        "id", "nullif(id % 3, 2) AS key", "id * 7 % 90 AS at", "id % 11 - 5 AS x"
    )
    window_exprs = [
        "sum(x) OVER (PARTITION BY key ORDER BY at) AS running_total",
        "sum(x) OVER (PARTITION BY key) AS key_total",
    ]
    assert_same_rows(
        with_running_total(df, ["key"], "at", "at div 10", "x"),
        df.selectExpr("*", *window_exprs),
    )


def test_blockwise_next_row_matches_window_lead(spark):
    df = spark.range(400).selectExpr(
        "id * 37 % 1009 - 500 AS id", "nullif(id % 3, 2) AS key", "id % 5 AS at"
    )
    result_df = with_next_row(
        df, ["key"], ["at", "id"], ["struct(at, shiftright(id, 7))", "at"], ["id"]
    )
    expected_df = df.selectExpr(
        "id", "lead(id) OVER (PARTITION BY key ORDER BY at, id) AS next"
    )
    assert_same_rows(result_df.selectExpr("id", "following.id AS next"), expected_df)


def test_diff_cells_handles_nulls_and_tolerance(spark):
    schema = "key int, x double, label string"
    old_df = make_dataframe(
        spark,
        schema,
        [
            (None, 1.0, None),
            (1, 1.0, "a"),
            (2, None, "a"),
            (3, None, None),
            (5, 1.0, "a"),
        ],
    )
    new_df = make_dataframe(
        spark,
        schema,
        [
            (None, 1.0, None),
            (1, 1.001, "a"),
            (2, 0.0, "A"),
            (4, None, None),
            (5, 3.0, "a"),
        ],
    )
    assert row_counts(diff_cells(old_df, new_df, ["key"], tolerance=0.01)) == Counter(
        [
            (2, "changed", "x", None, "0.0", None),
            (2, "changed", "label", "a", "A", None),
            (3, "removed", None, None, None, None),
            (4, "added", None, None, None, None),
            (5, "changed", "x", "1.0", "3.0", 2.0),
        ]
    )
