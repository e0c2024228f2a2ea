"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.files import PARQUET_CODEC, HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage and return its URI. It is deleted when the application exits."""
    folder = HadoopPath(
        spark, f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder.uri


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, so it is computed only once.

    Unlike a cache, the files survive executor loss, and each reader scans only the columns it needs.
    """
    return _read_materialized(frame, create_scratch_folder(frame.sparkSession, purpose))


@contextmanager
def held(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete its files on context exit, so long-running jobs do not leak storage."""
    folder = create_scratch_folder(frame.sparkSession, purpose)
    try:
        yield _read_materialized(frame, folder)
    finally:
        HadoopPath(frame.sparkSession, folder).remove_temporary()


def _read_materialized(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows", compression=PARQUET_CODEC)
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")
