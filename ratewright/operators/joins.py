"""Equi-joins that handle data skew on the join key.

Spark estimates sizes from compressed files, often far too low, and would broadcast tables
that grow with the data. These joins therefore use sort-merge unless a side's row count is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.expressions import aliased_columns, aliased_sql

HOT_KEY_ROWS_SETTING = "spark.ratewright.hotKeyRows"
HOT_KEY_ROWS = 100_000

BROADCAST_ROWS_SETTING = "spark.ratewright.broadcastRows"
BROADCAST_ROWS = 1_000_000

# Enough salts per shuffle partition for hashing to distribute even a single key evenly across all tasks.
SALTS_PER_PARTITION = 16

# Maximum number of keys to push down to the file scan for data skipping.
MAX_PUSHDOWN_KEYS = 500


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the row count is within the broadcast limit. For a stored table this reads only file footers."""
    return df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
    )


def _find_hot_keys(census: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys above the hot key threshold, with their salt count in `_salts`.

    The result is limited to one key per shuffle partition, which bounds the broadcast size. No remaining
    key can have more rows than an average partition.
    """
    num_partitions = int(census.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = get_hot_key_threshold(census)
    salt_count_expr = f"int(least(_rows div {rows_per_salt} + 1, {SALTS_PER_PARTITION * num_partitions}))"
    return (
        census.groupBy(*keys)
        .agg(*aliased_columns(_rows="count(*)"))
        .filter(f"_rows > {rows_per_salt}")
        .orderBy(F.desc("_rows"), *keys)
        .limit(num_partitions)
        .selectExpr(*keys, *aliased_sql(_salts=salt_count_expr))
    )


def key_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str = "true",
    null_safe: bool = False,
) -> DataFrame:
    """Join on the shared `keys` and an additional SQL `condition`, keeping one copy of the key columns.

    With `null_safe`, a null key matches a null key. Other column names must differ between the sides.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    join_condition = " AND ".join(
        [
            *(f"{key} {equality_op} {alias}" for key, alias in right_aliases.items()),
            f"({condition})",
        ]
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    if how in ("right", "full"):
        joined = joined.withColumns(
            {
                key: F.expr(f"coalesce({key}, {alias})")
                for key, alias in right_aliases.items()
            }
        )
    return joined.drop(*right_aliases.values())


def join_aggregate(rows: DataFrame, aggregate: DataFrame, *keys: str) -> DataFrame:
    """Left-join an aggregate on its grouping keys, reusing its partitioning. `rows` must have no hot keys."""
    return rows.join(aggregate.hint("merge"), list(keys), "left")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
    census: DataFrame | None = None,
    condition: str = "true",
    null_safe: bool = False,
) -> DataFrame:
    """Run `key_join`, salting the hot keys of `left` to distribute their rows across tasks.

    Adaptive query execution cannot split a skewed partition whose other side is an aggregate on the
    join key, which is the usual case here. `right` is the side with few rows per key, and only its
    hot key rows are replicated. The salt is a deterministic hash of row values, so a task retried
    after executor loss sends every row to the same partition.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        spread: columns of `left` to hash into the salt. They should vary within a hot key.
        census: a cheaper DataFrame with roughly the same key distribution as `left`. It is only
            used to detect hot keys and never affects the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would keep unmatched copies of `few`"
        )
    hot_keys = _find_hot_keys(left if census is None else census, keys)

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        tagged = key_join(df, F.broadcast(hot_keys), keys, "left", null_safe=True)
        return tagged.selectExpr("*", *aliased_sql(_salt=salt_expr)).drop("_salts")

    salted_left = with_salt(
        left, f"int(pmod(xxhash64({', '.join(spread)}), coalesce(_salts, 1)))"
    )
    replicated_right = with_salt(
        right, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    ).hint("merge")
    return key_join(
        salted_left,
        replicated_right,
        [*keys, "_salt"],
        how,
        condition=condition,
        null_safe=null_safe,
    ).drop("_salt")


class KeyFilter:
    """Semi-join filter that keeps rows whose keys occur in `keys_df`, which should be cheap to read.

    A small key set is broadcast, so the filtered table is not shuffled. For a large set, only keys that are
    hot in the filtered table are broadcast, so its large groups skip the shuffle even if their rows are identical.
    """

    def __init__(
        self, keys_df: DataFrame, keys: Sequence[str], null_safe: bool = False
    ):
        self.is_small = fits_broadcast(keys_df)
        self._wanted = keys_df.select(*keys)
        self._keys = keys
        self._null_safe = null_safe
        first_key_values = [
            key
            for (key,) in keys_df.select(keys[0])
            .distinct()
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        ]
        in_key_values = F.col(keys[0]).isin(
            [key for key in first_key_values if key is not None]
        )
        self._pushed = (
            in_key_values | F.isnull(keys[0])
            if len(first_key_values) <= MAX_PUSHDOWN_KEYS
            else F.lit(True)
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        semi_join = partial(
            key_join, keys=self._keys, how="left_semi", null_safe=self._null_safe
        )
        rows = rows.filter(self._pushed)
        if self.is_small:
            return semi_join(rows, F.broadcast(self._wanted))
        distinct_keys = self._wanted.distinct()
        hot_keys = F.broadcast(_find_hot_keys(rows, self._keys).drop("_salts"))
        non_hot_rows = key_join(rows, hot_keys, self._keys, "left_anti", null_safe=True)
        return semi_join(rows, F.broadcast(semi_join(distinct_keys, hot_keys))).union(
            semi_join(non_hot_rows, distinct_keys.hint("merge"))
        )


def repeat_rows(df: DataFrame, count_column: str, spread: Sequence[str]) -> DataFrame:
    """Repeat each row by its value in `count_column`, which must be positive, and drop that column.

    Only rows with large counts are shuffled, in chunks that go to different tasks. `spread` should identify a row.
    """
    chunk_size = get_hot_key_threshold(df)
    chunks = df.selectExpr(
        "*",
        *aliased_sql(
            _done=f"explode(sequence(0L, {count_column} - 1L, {chunk_size}L))"
        ),
    )
    return (
        chunks.filter("_done = 0")
        .union(chunks.filter("_done > 0").repartition(*spread, "_done"))
        .selectExpr(
            "*",
            *aliased_sql(
                _copy=f"explode(sequence(1L, least({count_column} - _done, {chunk_size}L)))"
            ),
        )
        .drop(count_column, "_done", "_copy")
    )
