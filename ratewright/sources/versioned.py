"""Versioned Parquet tables with atomic batch appends and upserts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewright.functions.expressions import aliased_columns, aliased_sql
from ratewright.operators.joins import fits_broadcast, key_join
from ratewright.operators.reshape import union_all
from ratewright.sources.files import HadoopPath

BatchId = int | str


class _Commit(NamedTuple):
    """A data folder covering versions `first` through `version`. The two are equal except in compaction commits."""

    version: int
    first: int
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return f"{self.version:09d}.{self.first}.{self.attempt}.{self.batch}"


class VersionedTable:
    """A merge-on-read table with atomic, idempotent batch writes.

    Each batch is written to a new folder and becomes visible only once its marker is in `_commits`.
    A crash therefore never leaves a batch partially applied, and replaying a batch is a no-op.
    Only changed keys are written, so the cost of an upsert scales with the batch rather than the
    table. Files are never modified or deleted. Concurrent writers are not supported.

    Args:
        keys: the upsert key columns. If empty, the table is append-only.
        compact_after: the number of commit folders that can accumulate before compaction.
        order: the sort columns, `keys` by default, which enable data skipping on selective reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        compact_after: int = 32,
        order: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._spark = spark
        self._compact_after = max(compact_after, 2)
        self._order = list(order or keys)
        self._root = HadoopPath(spark, path)
        self._schema: StructType | None = None
        self._by_batch: dict[str, _Commit] = {}
        self._live: list[_Commit] = []

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        self._follow()
        return list(self._by_batch)

    def has(self, batch_id: BatchId) -> bool:
        self._follow()
        return str(batch_id) in self._by_batch

    def apply(
        self, rows: DataFrame, batch_id: BatchId, touched: DataFrame | None = None
    ) -> None:
        """Append or upsert `rows`, replacing all existing rows whose key appears in `rows` or `touched`."""
        if not re.fullmatch(r"[\w-]+", str(batch_id)):
            raise ValueError(
                f"a batch is named with letters, digits, '-' and '_', not {batch_id!r}"
            )
        if self.has(batch_id):
            return
        changes_df = rows.selectExpr("*", *aliased_sql(_present="true"))
        if touched is not None:
            changes_df = union_all(
                [
                    changes_df,
                    touched.selectExpr(
                        *self.keys, *aliased_sql(_present="false")
                    ).distinct(),
                ]
            )
        self._commit(changes_df, batch_id)
        if to_compact := self._piled_up():
            compacted_df = (
                self.read().selectExpr("*", *aliased_sql(_present="true"))
                if self.keys
                else self._scan(to_compact)
            )
            # Salt with a row hash so that a skewed key can be split across several files.
            compacted_df = compacted_df.repartitionByRange(
                *self._order, F.hash(*compacted_df.columns)
            )
            self._commit(compacted_df, batch_id, first=to_compact[0].first)

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later commits."""
        self._follow()
        df = self._scan(self._live)
        if self.keys and len(self._live) > 1:
            changes_df = self._scan(self._live[1:])
            latest_df = changes_df.groupBy(*self.keys).agg(
                *aliased_columns(_latest="max(_version)")
            )
            latest_df = latest_df.hint(
                "broadcast" if fits_broadcast(changes_df) else "merge"
            )
            df = key_join(
                df,
                latest_df,
                self.keys,
                "left_anti",
                condition="_version < _latest",
                null_safe=True,
            )
        return self._visible(df)

    def read_batches(self, batch_ids: Iterable[BatchId]) -> DataFrame:
        """Return the rows that the given batches added to an append-only table."""
        self._follow()
        versions = [
            self._by_batch[batch_id].version
            for batch_id in map(str, batch_ids)
            if batch_id in self._by_batch
        ]
        commits = [
            commit
            for commit in self._live
            if any(commit.first <= v <= commit.version for v in versions)
        ]
        return self._visible(
            self._scan(commits).filter(F.col("_version").isin(versions))
        )

    def read_before(self, batch_id: BatchId) -> DataFrame:
        """Return the rows committed to an append-only table before the given batch."""
        self._follow()
        return self._visible(
            self._scan(self._live).filter(
                f"_version < {self._by_batch[str(batch_id)].version}"
            )
        )

    def superseded(self) -> list[str]:
        """List unreferenced data folders, which a retention job can delete while no writer is running."""
        self._follow()
        live_names = {commit.name for commit in self._live}
        return [
            f"{self._root.uri}/{name}"
            for name in self._root.names()
            if name[0].isdigit() and name not in live_names
        ]

    def _follow(self) -> int:
        """Load new commit log entries, looking each up by version number, and return the next version."""
        for version in count(self._live[-1].version + 1 if self._live else 0):
            if not (markers := (self._root / f"_commits/{version:09d}").names()):
                return version
            _, first_version, attempt_id, batch_id = markers[-1].split(".")
            commit = _Commit(version, int(first_version), attempt_id, batch_id)
            self._by_batch.setdefault(batch_id, commit)
            self._live = [
                *(
                    previous
                    for previous in self._live
                    if previous.version < commit.first
                ),
                commit,
            ]

    def _piled_up(self) -> list[_Commit]:
        """Return the commits due for compaction. Append-only tables compact in tiers to limit write amplification."""
        if self.keys:
            return self._live if len(self._live) > self._compact_after else []
        batch_count, folder_count = len(self._by_batch), 1
        while batch_count % self._compact_after == 0:
            batch_count = batch_count // self._compact_after
            folder_count = folder_count + self._compact_after - 1
        return self._live[-folder_count:] if folder_count > 1 else []

    def _commit(
        self, rows: DataFrame, batch_id: BatchId, first: int | None = None
    ) -> None:
        version = self._follow()
        commit = _Commit(
            version,
            version if first is None else first,
            uuid.uuid4().hex[:8],
            str(batch_id),
        )
        if "_version" not in rows.columns:
            rows = rows.selectExpr("*", *aliased_sql(_version=str(version)))
        sorted_df = rows.sortWithinPartitions(*self._order) if self._order else rows
        sorted_df.write.parquet(f"{self._root.uri}/{commit.name}")
        (self._root / f"_commits/{version:09d}/{commit.name}").touch()
        self._schema = rows.schema
        self._follow()

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(
                f"no such batch has been applied to {self._root.uri}"
            )
        reader = (
            self._spark.read
            if self._schema is None
            else self._spark.read.schema(self._schema)
        )
        return reader.parquet(
            *(f"{self._root.uri}/{commit.name}" for commit in commits)
        )

    @staticmethod
    def _visible(rows: DataFrame) -> DataFrame:
        return rows.filter("_present").drop("_present", "_version")
