"""Read and write tables at `<folder>/<name>.parquet`, which may be a single file or a folder of part files."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.files import PARQUET_CODEC, HadoopPath
from ratewright.sources.schemas import (
    CLAIMS_SCHEMA,
    CLAIMS_TABLE,
    VEHICLE_TABLE,
    Schema,
    validate_schema,
    source_schemas,
)
from ratewright.study import STUDY, Study

COMPLETION_MARKER = "_SUCCESS"
PREVIOUS_VERSIONS_FOLDER = "_earlier"


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_validated_table(
    spark: SparkSession, folder: str, name: str, schema: Schema
) -> DataFrame:
    """Read a table, validate it against `schema` and select only the schema's columns."""
    df = read_table(spark, folder, name)
    validate_schema(name, df, schema)
    return df.selectExpr(*schema)


def scan_policy(
    spark: SparkSession, folder: str, table: str = VEHICLE_TABLE, study: Study = STUDY
) -> DataFrame:
    """Read a landed policy warehouse table by logical name. Raises `SchemaError` on a schema mismatch."""
    return read_validated_table(spark, folder, table, source_schemas(study)[table])


def scan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed reserve records. Raises `SchemaError` on a schema mismatch."""
    return read_validated_table(spark, folder, CLAIMS_TABLE, CLAIMS_SCHEMA)


def is_table_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table has the `_SUCCESS` marker left by a completed `write_table`."""
    return HadoopPath(spark, f"{table_path(folder, name)}/{COMPLETION_MARKER}").exists()


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written files.

    Data is written to a staging folder and renamed into place once complete, so the previous version
    stays readable during the write and after a failure. On success it is archived under `<folder>/_earlier`.
    """
    spark = frame.sparkSession
    path = table_path(folder, name)
    attempt_id = uuid.uuid4().hex[:8]
    _validate_overwrite_target(frame, path)
    target = HadoopPath(spark, path)
    staging = HadoopPath(spark, f"{folder}/_writing-{name}-{attempt_id}")
    staging.create_temporary()
    try:
        writer = frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet((staging / "rows").uri, compression=PARQUET_CODEC)
        backup = HadoopPath(
            spark,
            f"{folder}/{PREVIOUS_VERSIONS_FOLDER}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{attempt_id}",
        )
        if target.exists():
            target.move_to(backup)
        try:
            (staging / "rows").move_to(target)
        finally:
            if not target.exists() and backup.exists():
                backup.move_to(target)
    finally:
        staging.remove_temporary()
    return spark.read.schema(frame.schema).parquet(path)


def _validate_overwrite_target(frame: DataFrame, path: str) -> None:
    """Raise if `path` contains anything other than Spark output, or is an input of `frame`."""
    target = HadoopPath(frame.sparkSession, path)
    entries = target.names()
    if unexpected := [
        entry for entry in entries if not entry.startswith(("part-", "_", "."))
    ]:
        raise FileExistsError(
            f"{path} is not a table written by Spark (it holds {unexpected[0]}); leaving it alone"
        )
    target_prefix = urlsplit(target.uri).path + "/"
    if entries and any(
        unquote(urlsplit(file).path).startswith(target_prefix)
        for file in frame.inputFiles()
    ):
        raise ValueError(f"{path} is an input of the rows that would replace it")
