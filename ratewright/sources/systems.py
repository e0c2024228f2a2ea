"""Parquet and JDBC source systems for table ingestion."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.tables import read_table


@dataclass(frozen=True)
class Extract:
    """Extraction settings for one logical table.

    Attributes:
        source: a table name or a query. `{prefix}` is a placeholder for the shared table name prefix.
        where: a Spark SQL predicate, which Spark pushes down to the source system.
        split_by: a numeric partition column for parallel JDBC reads.
        prepare: SQL to prepend to the query, for databases that allow WITH only at the top level.
    """

    source: str
    where: str = "true"
    split_by: str | None = None
    prepare: str | None = None

    @property
    def is_query(self) -> bool:
        return re.match(r"\s*(select|with)\s", self.source, re.IGNORECASE) is not None

    def with_prefix(self, prefix: str) -> Extract:
        prepare_query = self.prepare and self.prepare.replace("{prefix}", prefix)
        return Extract(
            self.source.replace("{prefix}", prefix).strip(),
            self.where,
            self.split_by,
            prepare_query,
        )


@dataclass(frozen=True)
class FolderSource:
    """A folder of Parquet tables. Queries use Spark SQL and can reference the path with the `{folder}` placeholder."""

    path: str

    def read(self, spark: SparkSession, extract: Extract) -> DataFrame:
        if extract.is_query:
            return spark.sql(extract.source.replace("{folder}", self.path))
        return read_table(spark, self.path, extract.source)


@dataclass(frozen=True)
class DatabaseSource:
    """A JDBC database. Extracts with a partition column are read in parallel over `connections` key ranges.

    The URL and options may contain passwords, so they are excluded from the repr.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, spark: SparkSession, extract: Extract) -> DataFrame:
        relation = (
            f"({extract.source}) source_rows" if extract.is_query else extract.source
        )
        options = {
            "url": self.url,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        if extract.prepare:
            options["prepareQuery"] = extract.prepare
        if partition_col := extract.split_by:
            bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {relation}) bounds"
            low, high = spark.read.load(
                format="jdbc", dbtable=bounds_query, **options
            ).first()
            if low is not None:
                options.update(
                    partitionColumn=partition_col,
                    lowerBound=int(low),
                    upperBound=int(high),
                    numPartitions=self.connections,
                )
        return spark.read.load(format="jdbc", dbtable=relation, **options)


Source = FolderSource | DatabaseSource


def resolve_source(address: str | None) -> Source | None:
    """Return the source for a JDBC URL or folder path, or None if the address is empty."""
    if not address:
        return None
    return (
        DatabaseSource(address)
        if address.startswith("jdbc:")
        else FolderSource(address)
    )
