"""Shared streaming infrastructure: the file source, checkpointing and an idempotent sink."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.files import HadoopPath
from ratewright.sources.schemas import schema_to_ddl, source_schemas
from ratewright.sources.scratch import create_scratch_folder
from ratewright.sources.tables import read_validated_table, table_path
from ratewright.sources.versioned import VersionedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per micro-batch.
        interval: processing-time interval, such as "1 minute", for a job that runs until it is stopped.
            If unset, the job processes the available files and returns.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


CATCH_UP_TRIGGER = Pace()


class StreamJob:
    """A streaming job that stores its tables and checkpoint in its own folder under `output`.

    Tables track batch IDs, so they must stay with their checkpoint. To start over, use a new `output`.
    """

    def __init__(self, spark: SparkSession, name: str, output: str | None, pace: Pace):
        self._spark, self._pace = spark, pace
        self._folder = f"{output or create_scratch_folder(spark, 'stream')}/{name}"

    def read(self, folder: str, table: str) -> DataFrame:
        """Read a source table as a file stream, including files with old modification times."""
        schema = source_schemas()[table]
        if any(
            not name.startswith(("_", "."))
            for name in HadoopPath(self._spark, table_path(folder, table)).names()
        ):
            read_validated_table(self._spark, folder, table, schema)
        options = {
            "maxFilesPerTrigger": self._pace.files_per_batch,
            "maxFileAge": "36500d",
        }
        # Unlike a plain path, a glob can match either a single file or a folder of files.
        return (
            self._spark.readStream.schema(schema_to_ddl(schema))
            .options(**options)
            .parquet(f"{folder}/{{{table}}}.parquet")
        )

    def table(
        self, name: str, keys: Sequence[str] = (), order: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder}/{name}", keys, order=order)

    def run(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int | str], None],
        *sinks: VersionedTable,
    ) -> None:
        """Pass each micro-batch's new and updated rows to `write_batch`, which writes to `sinks`.

        On restart, Spark replays the unfinished batch with the same ID, and tables that have already
        committed it skip it. If no file has ever arrived, the sinks are created as empty tables.
        """
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with _use_disk_state_store(self._spark):
            query = writer.start(checkpointLocation=f"{self._folder}/_progress")
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not all(table.batches() for table in sinks):
            write_batch(self._spark.createDataFrame([], stream_df.schema), "empty")

    def keep_current(self, totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate after each batch, and return the stored table."""
        table = self.table("totals", keys)
        self.run(totals_df, table.apply, table)
        return table.read()


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for queries started in this block, unless the session sets a provider."""
    with _QUERY_START_LOCK:
        configured_provider = spark.conf.get(STATE_STORE_SETTING, None)
        spark.conf.set(STATE_STORE_SETTING, configured_provider or DISK_STATE_STORE)
        try:
            yield
        finally:
            if configured_provider is None:
                spark.conf.unset(STATE_STORE_SETTING)
