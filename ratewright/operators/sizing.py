"""Partition sizing that scales the number of tasks with the row count.

Spark sizes tasks by compressed bytes. Keys, codes and amounts compress so well that a task of the
default size can need gigabytes to sort or group its rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.operators.joins import get_hot_key_threshold
from ratewright.session import SETTINGS, configured

TASK_ROWS_SETTING = "spark.ratewright.taskRows"
TASK_ROWS = 1_000_000

TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
TASK_BYTES = 16 << 20

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# Hot keys are detected by sampling. This is the expected number of sampled rows for a key at the threshold.
SAMPLED_ROWS = 100


def _estimate_task_count(spark: SparkSession, row_count: int) -> int:
    return math.ceil(row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))


def _estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    default_partitions = spark.conf.get(
        INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    return max(_estimate_task_count(spark, row_count), int(default_partitions))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def override_task_sizes(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily configure small tasks for a job over `row_count` narrow rows. Smaller session sizes are kept.

    The overrides apply to actions run inside the `with` block, not to DataFrames that are only defined there.
    """
    settings = {
        name: str(min(_parse_byte_size(spark.conf.get(name)), TASK_BYTES))
        for name in TASK_BYTES_SETTINGS
    }
    settings[INITIAL_PARTITIONS_SETTING] = str(
        _estimate_partition_count(spark, row_count)
    )
    settings[METHOD_LIMIT_SETTING] = spark.conf.get(
        METHOD_LIMIT_SETTING, SETTINGS[METHOD_LIMIT_SETTING]
    )
    return configured(spark, settings)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions for `row_count` narrow rows downstream. No key may be hot.

    If one task per core is enough, Spark chooses the partition count.
    """
    spark = df.sparkSession
    if _estimate_task_count(spark, row_count) <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(_estimate_partition_count(spark, row_count), *keys)


def reduce_by_key(
    df: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    fan_out: int = 1,
) -> DataFrame:
    """Apply `reduce_fn`, an aggregation that handles each key independently and has nearly as many groups as rows.

    Map-side aggregation of such rows gains little and keeps a whole file split in memory, so they are
    repartitioned first. Only hot keys, at most one per partition, are aggregated map-side.
    The sample used to detect these keys never affects the result.

    Args:
        fan_out: rows that `reduce_fn` holds per input row, whether from expanding it or from further grouping and sorting.
    """
    row_count = df.count() * fan_out
    hot_key_threshold = get_hot_key_threshold(df)
    fraction = min(SAMPLED_ROWS / hot_key_threshold, 1.0)
    hot_key_counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .filter(F.col("count") > fraction * hot_key_threshold)
    )
    hot_keys = [
        row[key]
        for row in hot_key_counts.orderBy(F.desc("count")).take(
            _estimate_partition_count(df.sparkSession, row_count)
        )
    ]
    if not hot_keys:
        return reduce_fn(repartition_by_keys(df, [key], row_count))
    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    is_hot = (
        in_hot_keys | F.isnull(key)
        if None in hot_keys
        else in_hot_keys & F.isnotnull(key)
    )
    return reduce_fn(repartition_by_keys(df.filter(~is_hot), [key], row_count)).union(
        reduce_fn(df.filter(is_hot))
    )
