"""Scheduled refresh: land the sources, then rebuild and validate the exhibits."""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import money
from ratewright.functions.expressions import aliased_columns, literal
from ratewright.jobs.build import CHECK_RESULTS
from ratewright.jobs.exhibits import EXHIBITS, run_checks, store_exhibits
from ratewright.jobs.landing import SourceGroup, claims_group, land, policy_group
from ratewright.operators.reshape import union_all
from ratewright.parallel import run_concurrently
from ratewright.plans.book import Book
from ratewright.plans.enrichment import LookupFile
from ratewright.plans.quarterly import coverage_total_expr
from ratewright.sources.files import HadoopPath
from ratewright.sources.schemas import MONEY, source_schemas
from ratewright.sources.scratch import create_scratch_folder
from ratewright.sources.systems import FolderSource
from ratewright.sources.tables import read_table, write_table
from ratewright.study import STUDY, Study

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 10.0
LAST_STAGE = "check"


class RefreshCheckpoint:
    """Tracks completed refresh stages with marker files under `<output>/_refresh`.

    The latest run is resumed if it is incomplete and used the same settings.
    Otherwise a new run starts and re-reads the sources.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: str, retry_seconds: float
    ):
        runs_path = HadoopPath(spark, f"{output}/_refresh")
        fingerprint = hashlib.sha256(settings.encode()).hexdigest()[:12]
        run_ids = runs_path.names()
        should_resume = (
            run_ids
            and run_ids[-1].endswith(fingerprint)
            and not (runs_path / run_ids[-1] / LAST_STAGE).exists()
        )
        self._folder = runs_path / (
            run_ids[-1] if should_resume else f"{len(run_ids):06d}-{fingerprint}"
        )
        self._retry_seconds = retry_seconds
        (self._folder / "started").touch()

    def run(self, stage: str, task: Callable[[], object]) -> None:
        """Run a stage unless it has already completed, retrying up to `MAX_RETRIES` times."""
        marker = self._folder / stage
        if marker.exists():
            log.info("stage %s is already done", stage)
            return
        for retries_left in range(MAX_RETRIES, -1, -1):
            try:
                task()
                break
            except Exception:
                if not retries_left:
                    raise
                log.warning(
                    "stage %s failed; trying again in %s seconds",
                    stage,
                    self._retry_seconds,
                    exc_info=True,
                )
                time.sleep(self._retry_seconds)
        marker.touch()


def refresh(
    spark: SparkSession,
    groups: Sequence[SourceGroup],
    landing: str,
    output: str,
    study: Study = STUDY,
    retry_seconds: float = RETRY_DELAY_SECONDS,
    lookups: Sequence[LookupFile] = (),
) -> DataFrame:
    """Land all groups concurrently, build and validate the exhibits, and return a per-table report.

    Failed checks do not raise; they are counted in the report's `failures` column.
    """
    checkpoint = RefreshCheckpoint(
        spark, output, repr((groups, landing, study, list(lookups))), retry_seconds
    )
    exhibits: dict[str, DataFrame] = {}

    def build_exhibits() -> None:
        book = Book(
            spark, landing, study, lookups=[lookup.read(spark) for lookup in lookups]
        )
        exhibits.update(store_exhibits(book, output))

    landing_tasks = {
        f"land-{group.name}": partial(land, spark, [group], landing, study)
        for group in groups
    }
    run_concurrently(
        spark,
        **{
            stage: partial(checkpoint.run, stage, task)
            for stage, task in landing_tasks.items()
        },
    )
    checkpoint.run("build", build_exhibits)

    exhibits = exhibits or {name: read_table(spark, output, name) for name in EXHIBITS}
    checkpoint.run(
        LAST_STAGE, lambda: write_table(run_checks(exhibits), output, CHECK_RESULTS)
    )
    return _build_refresh_report(
        Book(spark, landing, study), exhibits, read_table(spark, output, CHECK_RESULTS)
    )


def _build_refresh_report(
    book: Book, exhibits: dict[str, DataFrame], check_results: DataFrame
) -> DataFrame:
    def summarize_table(
        name: str, stage: str, df: DataFrame, amount_expr: str
    ) -> DataFrame:
        return df.agg(
            *aliased_columns(
                table_name=literal(name),
                stage=literal(stage),
                row_count="count(*)",
                control_total=money(f"sum({amount_expr})"),
            )
        )

    # A landed table's control total is the sum of its first money column.
    landing_stats = [
        summarize_table(
            name,
            "land",
            book.table(name),
            next((column for column in schema if schema[column] == MONEY), "NULL"),
        )
        for name, schema in source_schemas(book.study).items()
    ]
    amount_exprs = {
        "exhibit1": "NULL",
        "exhibit2": coverage_total_expr("loss", book.study),
    }
    exhibit_stats = [
        summarize_table(name, "build", df, amount_exprs[name])
        for name, df in exhibits.items()
    ]
    failures = (
        check_results.filter("severity = 'error'")
        .groupBy("table_name")
        .agg(*aliased_columns(failures="sum(failures)"))
    )
    return union_all([*landing_stats, *exhibit_stats]).join(
        failures, "table_name", "left"
    )


def monthly_refresh(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    landing: str | None = None,
    output: str | None = None,
    lookups: Sequence[LookupFile] = (),
) -> DataFrame:
    """Run `refresh` with one folder as the source of both the policy tables and the claims."""
    groups = [
        policy_group(FolderSource(folder), study),
        claims_group(FolderSource(folder), study),
    ]
    landing = landing or create_scratch_folder(spark, "landing")
    output = output or create_scratch_folder(spark, "exhibits")
    return refresh(spark, groups, landing, output, study, lookups=lookups)
