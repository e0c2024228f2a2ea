"""Claim totals per term and quarter, updated incrementally from batches of reserve records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
)
from ratewright.incremental.ledger import compute_correcting_entries
from ratewright.operators.joins import KeyFilter
from ratewright.operators.reshape import union_all
from ratewright.plans import claims
from ratewright.plans.book import Book
from ratewright.plans.vehicles import COVER_DATE_COLUMNS, PERIOD_KEYS
from ratewright.sources.files import HadoopPath
from ratewright.sources.schemas import CLAIMS_TABLE, was_recorded_before
from ratewright.sources.scratch import held, create_scratch_folder
from ratewright.sources.versioned import VersionedTable
from ratewright.study import STUDY, Study


class ClaimTotals:
    """A book's stored `accqtr_claims` table, with an added `last_batch` column.

    Counts cannot be updated from totals alone: a booking may belong to a feature that is already
    counted, or turn an unpaid feature into a paid one. The feature ledger keeps that history as sums
    per batch and feature, and the cover ledger tracks added (+1) and removed (-1) cover periods.
    A batch is committed only once it is applied to the totals, regardless of the ledgers' state.
    """

    def __init__(self, book: Book, output: str):
        self.book = book
        self.ledger = VersionedTable(
            book.spark, f"{output}/feature_ledger", order=claims.FEATURE_KEYS[:2]
        )
        self.cover = VersionedTable(
            book.spark, f"{output}/cover_ledger", order=["pol_num"]
        )
        self.totals = VersionedTable(
            book.spark, f"{output}/claim_totals", claims.TERM_QUARTER_KEYS
        )

    def merge(self, reserves: DataFrame, batch_id: int) -> None:
        """Merge a batch of reserve records using the stored cover periods, rewriting only the affected totals."""
        self.cover.apply(self._cover_entries(), "initial")
        self._post_bookings(self._booking_entries(reserves), batch_id)

    def catch_up(self) -> None:
        """Reconcile the ledgers with the book, merging additions and removals as new batches.

        This picks up late-arriving rows with an old booking time, as well as changed terms.
        """
        reserves = self.book.table(CLAIMS_TABLE)
        ledgers = (
            (self.cover, self._post_cover, self._cover_entries(), PERIOD_KEYS),
            (
                self.ledger,
                self._post_bookings,
                self._booking_entries(reserves),
                claims.FEATURE_KEYS,
            ),
        )
        # If an interrupted run wrote a batch to a ledger but not the totals, replay it from the ledger first.
        for ledger, post_entries, entries, _ in ledgers:
            if (latest_batch_id := ledger.batches()[-1]).isdigit():
                post_entries(entries, int(latest_batch_id))
        for ledger, post_entries, entries, keys in ledgers:
            with held(
                compute_correcting_entries(ledger.read(), entries, keys), "corrections"
            ) as corrections:
                if not corrections.isEmpty():
                    post_entries(corrections, max(map(int, self.totals.batches())) + 1)

    def _booking_entries(self, reserves: DataFrame) -> DataFrame:
        features = claims.aggregate_features(
            claims.filter_reserve_records(reserves, self.book.study)
        )
        return features.select(*claims.FEATURE_KEYS, *claims.FEATURE_AGGREGATES)

    def _cover_entries(self) -> DataFrame:
        return self.book.earning.selectExpr(
            *PERIOD_KEYS, *aliased_sql(step="1L")
        ).distinct()

    def _post_bookings(self, entries: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_id):
            return
        self.ledger.apply(entries, batch_id)
        new_entries = self.ledger.read_batches([batch_id])
        cover_entries = KeyFilter(new_entries, ["pol_num"]).apply(self.cover.read())
        active_periods = (
            cover_entries.groupBy(*PERIOD_KEYS)
            .agg(*aliased_columns(step="sum(step)"))
            .filter("step > 0")
        )
        self._move(
            self._roll_up(
                _compute_measure_deltas(new_entries, self.ledger.read_before(batch_id)),
                active_periods,
            ),
            batch_id,
        )

    def _post_cover(self, entries: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_id):
            return
        self.cover.apply(entries, batch_id)
        changed_periods = self.cover.read_batches([batch_id])
        feature_entries = KeyFilter(changed_periods, ["pol_num"]).apply(
            self.ledger.read()
        )
        measures = _compute_measure_deltas(feature_entries, feature_entries.limit(0))
        added, removed = (
            self._roll_up(measures, changed_periods.filter(predicate))
            for predicate in ("step > 0", "step < 0")
        )
        reversals = removed.selectExpr(
            *claims.TERM_QUARTER_KEYS,
            *aliased_sql(apply_template("-{}", claims.CLAIM_AGGREGATES)),
        )
        self._move(added.union(reversals), batch_id)

    def _roll_up(self, measures: DataFrame, periods: DataFrame) -> DataFrame:
        return claims.roll_up_to_terms(
            measures,
            periods.select("pol_num", "pol_pk", *COVER_DATE_COLUMNS),
            self.book.study,
        )

    def _move(self, deltas: DataFrame, batch_id: int) -> None:
        keys = claims.TERM_QUARTER_KEYS
        deltas = deltas.selectExpr("*", *aliased_sql(last_batch=str(batch_id)))
        if not self.totals.batches():
            self.totals.apply(deltas, batch_id)
            return
        with held(deltas, "movements") as staged_deltas:
            current_totals = KeyFilter(staged_deltas, keys, null_safe=True).apply(
                self.totals.read()
            )
            aggregates = aliased_columns(
                claims.CLAIM_AGGREGATES, last_batch="max(last_batch)"
            )
            merged = (
                union_all([current_totals, staged_deltas])
                .groupBy(*keys)
                .agg(*aggregates)
            )
            self.totals.apply(
                merged.filter("rpt_cnt > 0"),
                batch_id,
                touched=staged_deltas.filter("rpt_cnt < 0"),
            )


def _compute_measure_deltas(
    new_entries: DataFrame, prior_entries: DataFrame
) -> DataFrame:
    """Compute the change in claim measures for each incoming feature, given its prior ledger entries."""
    keys = claims.FEATURE_KEYS
    history = KeyFilter(new_entries, keys, null_safe=True).apply(prior_entries)
    sums = apply_template(
        "coalesce(sum({}), 0)", ["feature_cnt", "records_before", "paid_before"]
    )
    return (
        union_all(
            [
                new_entries,
                history.selectExpr(
                    *keys,
                    *aliased_sql(records_before="feature_cnt", paid_before="paid_loss"),
                ),
            ]
        )
        .groupBy(*keys)
        .agg(*aliased_columns(sums, incurred="sum(inc_loss)", paid="sum(paid_loss)"))
        .selectExpr(
            "*",
            *aliased_sql(
                rpt_cnt="int(records_before + feature_cnt > 0) - int(records_before > 0)",
                rptxcwop="int(paid_before + paid > 0) - int(paid_before > 0)",
            ),
        )
    )


def claims_incremental_upsert(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    closings: Sequence[date] = (date(2025, 6, 1), date(2025, 7, 1)),
) -> DataFrame:
    """Upsert changes from the landed tables into the stored claim totals and return the totals.

    The initial load merges one batch per accounting period: batch 0 covers bookings before the first
    closing date, and the final batch covers those since the last. Later runs merge only the changes.
    """
    book = Book(spark, folder, study)
    output = output or create_scratch_folder(spark, "claim-totals")
    store = ClaimTotals(book, output)
    load_marker = HadoopPath(spark, f"{output}/claim_totals/_loaded")
    has_run_before = bool(store.cover.batches())
    if not load_marker.exists():
        cutoff_predicates = [
            "false",
            *(
                was_recorded_before(CLAIMS_TABLE, closing_date)
                for closing_date in closings
            ),
            "true",
        ]
        for batch_id, (before_start, before_end) in enumerate(
            pairwise(cutoff_predicates)
        ):
            store.merge(
                book.table(CLAIMS_TABLE).filter(f"{before_end} AND NOT {before_start}"),
                batch_id,
            )
        load_marker.touch()
    if has_run_before:
        store.catch_up()
    return store.totals.read()
