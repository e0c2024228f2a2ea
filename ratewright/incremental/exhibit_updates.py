"""Incremental updates to the stored exhibits: Exhibit 1 by term, Exhibit 2 by quarter."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import money_sum
from ratewright.functions.expressions import aliased_columns, literal, aliased_sql
from ratewright.operators.compare import diff_rows
from ratewright.operators.joins import KeyFilter, join_aggregate
from ratewright.operators.reshape import union_all
from ratewright.operators.sizing import override_task_sizes
from ratewright.plans.book import Book
from ratewright.plans.quarterly import coverage_total_expr
from ratewright.plans.vehicles import PERIOD_KEYS
from ratewright.sources.schemas import (
    CLAIMS_TABLE,
    VEHICLE_TABLE,
    vehicle_detail_tables,
)
from ratewright.sources.scratch import held, create_scratch_folder
from ratewright.sources.versioned import BatchId, VersionedTable
from ratewright.study import STUDY, Study

FIRST_BUILD = "initial"


def compute_term_checksums(book: Book) -> DataFrame:
    """Compute an order-independent checksum per `pol_pk` over its vehicles' rows in all policy tables."""
    hash_template = "shiftright(xxhash64(to_json(struct(*)), {}), 32)"
    details = union_all(
        book.table(name).selectExpr(
            "veh_unit_pk", *aliased_sql(detail=hash_template.format(literal(name)))
        )
        for name in vehicle_detail_tables(book.study)
    )
    # Advancing the valuation date affects terms that are still earning, even if their rows are unchanged.
    earned_until = f"least(row_xptn_dt, {literal(book.study.valuation_date)})"
    vehicles = book.table(VEHICLE_TABLE).selectExpr(
        "veh_unit_pk", "pol_pk", *aliased_sql(own=hash_template.format(earned_until))
    )
    hashes = join_aggregate(
        vehicles,
        details.groupBy("veh_unit_pk").agg(*aliased_columns(details="sum(detail)")),
        "veh_unit_pk",
    )
    return hashes.groupBy("pol_pk").agg(
        *aliased_columns(digest="bit_xor(xxhash64(own, details))")
    )


class TermExhibit:
    """A stored Exhibit 1 that supports upserts by term. `built_in` holds the batch id of each row."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = VersionedTable(spark, f"{output}/exhibit1_by_term", ["pol_pk"])
        self.digests = VersionedTable(spark, f"{output}/term_digests", ["pol_pk"])

    def load(self, book: Book) -> None:
        """Write the full exhibit and its source checksums, unless the initial load has already run."""
        with override_task_sizes(book.spark, book.working_rows):
            self.digests.apply(compute_term_checksums(book), FIRST_BUILD)
            self.table.apply(
                book.exhibit1.selectExpr(
                    "*", *aliased_sql(built_in=literal(FIRST_BUILD))
                ),
                FIRST_BUILD,
            )

    def catch_up(self, book: Book) -> None:
        """Detect changed terms by comparing source checksums and merge them. No change feed is required."""
        checksum_diff = diff_rows(
            self.digests.read(), compute_term_checksums(book), ["pol_pk"], ["digest"]
        )
        with override_task_sizes(book.spark, book.working_rows), held(
            checksum_diff, "changed-terms"
        ) as changes:
            if not changes.isEmpty():
                batch_id = f"merge-{len(self.table.batches())}"
                self.merge(book, changes, batch_id)
                new_checksums = changes.filter("change_type != 'removed'").selectExpr(
                    "pol_pk", "new_digest AS digest"
                )
                self.digests.apply(new_checksums, batch_id, touched=changes)

    def merge(self, book: Book, changes: DataFrame, batch_id: BatchId) -> None:
        """Rebuild from `book` only the terms whose `pol_pk` appears in `changes`.

        Each term is rebuilt in full, since one vehicle can alter the vehicle count and territory of all
        its rows. For a deleted or moved vehicle, `changes` must also include its previous term.
        """
        if self.table.has(batch_id):
            return
        affected_vehicles = KeyFilter(changes, ["pol_pk"], null_safe=True).apply(
            book.table(VEHICLE_TABLE)
        )
        with override_task_sizes(book.spark, book.working_rows), held(
            affected_vehicles, "touched-vehicles"
        ) as vehicles:
            details = book.details_of(KeyFilter(vehicles, ["veh_unit_pk"]))
            rebuilt = book.variant(**{VEHICLE_TABLE: vehicles}, **details).exhibit1
            self.table.apply(
                rebuilt.selectExpr("*", *aliased_sql(built_in=literal(str(batch_id)))),
                batch_id,
                touched=changes,
            )


class QuarterExhibit:
    """A stored Exhibit 2 that supports overwriting a range of quarters. Each row records its `valuation_dt`.

    Batch ids are prefixed with their quarter range, so reads need only a filter per batch and no join.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._table = VersionedTable(spark, f"{output}/exhibit2_by_quarter")

    def restate(
        self,
        book: Book,
        batch_label: str,
        first_quarter: int,
        last_quarter: int = 999904,
    ) -> None:
        """Atomically replace a range of quarters without rewriting the files of other quarters."""
        study = replace(
            book.study, first_quarter=max(first_quarter, book.study.first_quarter)
        )
        exhibit_df = book.variant(study).exhibit2.filter(f"yyyyqt <= {last_quarter}")
        batch_df = exhibit_df.selectExpr(
            "*", *aliased_sql(valuation_dt=literal(study.valuation_date))
        )
        with override_task_sizes(book.spark, book.working_rows):
            self._table.apply(
                batch_df.sortWithinPartitions("yyyyqt"),
                f"{first_quarter}-{last_quarter}-{batch_label}",
            )

    def read(self) -> DataFrame:
        """Read each quarter from the latest batch that covers it."""
        batch_dfs, is_superseded = [], "false"
        for batch_id in reversed(self._table.batches()):
            batch_dfs.append(
                self._table.read_batches([batch_id]).filter(f"NOT ({is_superseded})")
            )
            first_quarter, last_quarter, _ = batch_id.split("-", 2)
            is_superseded += f" OR yyyyqt BETWEEN {first_quarter} AND {last_quarter}"
        return union_all(batch_dfs)


def exhibit1_incremental_merge(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    since: date = date(2025, 6, 1),
) -> DataFrame:
    """Load Exhibit 1 as of `since`, merge later vehicle updates, and flag the rebuilt rows.

    Later runs with the same `output` merge only the changes since the previous run.
    """
    book = Book(spark, folder, study)
    exhibit = TermExhibit(spark, output or create_scratch_folder(spark, "term-exhibit"))
    exhibit.load(
        book.variant(**{VEHICLE_TABLE: book.recorded_before(VEHICLE_TABLE, since)})
    )
    exhibit.catch_up(book)
    output_columns = (
        "agency",
        "bi_lmt",
        "ppa_cnt",
        "terr",
        "ee_total",
        "ep_total",
        "olep_total",
    )
    return exhibit.table.read().selectExpr(
        *PERIOD_KEYS,
        *output_columns,
        *aliased_sql(rebuilt=f"built_in != {literal(FIRST_BUILD)}"),
    )


def quarter_restatement(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    published: date = date(2025, 1, 1),
    from_quarter: int = 202403,
) -> DataFrame:
    """Load Exhibit 2 as of `published`, restate it from `from_quarter` onward, and return totals per quarter."""
    book = Book(spark, folder, study)
    published_book = book.variant(
        replace(study, valuation_date=published),
        **{CLAIMS_TABLE: book.recorded_before(CLAIMS_TABLE, published)},
    )
    exhibit = QuarterExhibit(
        spark, output or create_scratch_folder(spark, "quarter-exhibit")
    )
    exhibit.restate(published_book, FIRST_BUILD, study.first_quarter)
    exhibit.restate(book, f"at-{study.valuation_date}", from_quarter)
    totals = aliased_columns(
        row_count="count(*)",
        ee_pd="CAST(coalesce(sum(ee_pd), 0) AS DECIMAL(18, 4))",
        ep=f"sum({coverage_total_expr('ep', study)})",
        olep=f"CAST(sum({coverage_total_expr('olep', study)}) AS DECIMAL(28, 6))",
        loss=money_sum(coverage_total_expr("loss", study)),
        rpt_cnt=f"sum({coverage_total_expr('rpt_cnt', study)})",
    )
    return exhibit.read().groupBy("yyyyqt", "valuation_dt").agg(*totals)
