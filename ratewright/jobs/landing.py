"""Ingest source tables into a landing folder."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import money
from ratewright.functions.expressions import aliased_columns, literal
from ratewright.operators.reshape import union_all, unpivot_categories
from ratewright.parallel import run_concurrently
from ratewright.plans import claims
from ratewright.sources import schemas
from ratewright.sources.conversion import conform_to_schema, refusing_lossy_values
from ratewright.sources.scratch import create_scratch_folder
from ratewright.sources.systems import Extract, FolderSource, Source
from ratewright.sources.tables import write_table
from ratewright.study import STUDY, Study

log = logging.getLogger(__name__)


class NothingToLand(RuntimeError):
    """Raised when none of the requested tables has a configured source."""


@dataclass(frozen=True)
class SourceGroup:
    """Tables from one source system, keyed by logical name. The group is skipped if `source` is None."""

    name: str
    source: Source | None
    tables: Mapping[str, Extract]
    prefix: str = ""


def policy_group(
    source: Source | None, study: Study = STUDY, prefix: str = ""
) -> SourceGroup:
    """Define full extracts of the policy warehouse tables, each named `prefix` plus its logical name."""
    table_names = [schemas.VEHICLE_TABLE, *schemas.vehicle_detail_tables(study)]
    return SourceGroup(
        "policy",
        source,
        {
            name: Extract("{prefix}" + name, split_by="veh_unit_pk")
            for name in table_names
        },
        prefix,
    )


def claims_group(source: Source | None, study: Study = STUDY) -> SourceGroup:
    """Define the extract of the claims reserve table, with the study's scope filter pushed down to the source."""
    extract = Extract(
        schemas.CLAIMS_TABLE, where=claims.in_scope(study), split_by="clm_num"
    )
    return SourceGroup("claims", source, {schemas.CLAIMS_TABLE: extract})


def land(
    spark: SparkSession,
    groups: Sequence[SourceGroup],
    landing: str,
    study: Study = STUDY,
    only: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite the landed copy of each table in `groups`, or just those in `only`, and return the copies.

    Columns are cast to the landing schema where the cast is lossless. All types are validated before
    any write; if a value later fails to convert, that table keeps its previous copy.
    """
    expected_schemas = schemas.source_schemas(study)
    if unknown_tables := set(only).difference(*(group.tables for group in groups)):
        log.warning("no source group has the tables %s", sorted(unknown_tables))

    readers = {}
    for group in groups:
        requested_tables = [name for name in group.tables if not only or name in only]
        if requested_tables and group.source is None:
            log.warning(
                "the source of group %s is not set; skipping %s",
                group.name,
                ", ".join(requested_tables),
            )
            continue
        for name in requested_tables:
            readers[name] = partial(
                _read_source_table, spark, group, name, expected_schemas.get(name, {})
            )
    if not readers:
        raise NothingToLand(
            "nothing to land: check the table names and that the sources are set"
        )

    source_dfs = run_concurrently(spark, **readers)
    with refusing_lossy_values():
        return run_concurrently(
            spark,
            **{
                name: partial(write_table, df, landing, name)
                for name, df in source_dfs.items()
            },
        )


def _read_source_table(
    spark: SparkSession, group: SourceGroup, name: str, schema: schemas.Schema
) -> DataFrame:
    extract = group.tables[name].with_prefix(group.prefix)
    df = group.source.read(spark, extract)
    # Validate first to report missing columns before the filter fails on them. Filter before casting to allow pushdown.
    conform_to_schema(name, df, schema)
    return conform_to_schema(name, df.filter(extract.where), schema)


def describe_landed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report row counts, null counts and exact money totals per column, for reconciliation with the source."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        metrics = {"table_name": literal(name), "row_count": "count(*)"}
        for column, data_type in df.dtypes:
            metrics[f"null_count_{column}"] = f"count(*) - count(`{column}`)"
            metrics[f"amount_sum_{column}"] = money(
                f"sum(`{column}`)" if data_type == schemas.MONEY else "NULL"
            )
        return unpivot_categories(
            df.agg(*aliased_columns(metrics)),
            ["null_count", "amount_sum"],
            df.columns,
            "column_name",
        )

    profiles = union_all(profile_table(name, df) for name, df in tables.items())
    return profiles.select(
        "table_name", "column_name", "row_count", "null_count", "amount_sum"
    )


def land_tables(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    landing: str | None = None,
    only: Collection[str] = (),
) -> DataFrame:
    """Land all or selected policy tables from a folder and return their column profiles."""
    group = policy_group(FolderSource(folder), study)
    return describe_landed(
        land(
            spark,
            [group],
            landing or create_scratch_folder(spark, "landing"),
            study,
            only,
        )
    )


def land_prefilter(
    spark: SparkSession, folder: str, study: Study = STUDY, landing: str | None = None
) -> DataFrame:
    """Land the in-scope reserve records from a folder and return the landed table."""
    group = claims_group(FolderSource(folder), study)
    return land(
        spark, [group], landing or create_scratch_folder(spark, "landing"), study
    )[schemas.CLAIMS_TABLE]
