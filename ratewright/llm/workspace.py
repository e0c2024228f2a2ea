"""Store the intermediate tables of multi-step operators in the cluster's shared checkpoint directory."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.files import HadoopPath
from ratewright.sources.scratch import create_scratch_folder

Store = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_GROUP_BYTES = 16 << 20


@contextmanager
def workspace(
    spark: SparkSession, purpose: str, dictionaries: bool = True
) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame to shared storage as Parquet and reads it back.

    Checkpoints survive executor loss, so their shuffle files are cleaned up immediately. All checkpoints
    are deleted when the context exits; use `materialize` for results that must outlive it.
    Set `dictionaries=False` to disable Parquet dictionary encoding, which speeds up writes of
    high-cardinality values such as hashes.
    """
    scratch_dir = create_scratch_folder(spark, purpose)
    step_counter = itertools.count()
    write_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.enable.dictionary": dictionaries,
    }

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/step-{next(step_counter)}"
        df.write.options(**write_options).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield checkpoint
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        HadoopPath(spark, scratch_dir).remove_temporary()
