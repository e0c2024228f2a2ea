"""Large-loss alerts based on event time (when a transaction was booked) rather than arrival time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import INCURRED, publish, source_cents
from ratewright.functions.expressions import aliased_columns, literals, aliased_sql
from ratewright.incremental.ledger import append_and_recompute
from ratewright.operators.ordered import with_running_total
from ratewright.plans.claims import NOT_VOID
from ratewright.sources.schemas import CLAIMS_TABLE
from ratewright.streaming.runner import CATCH_UP_TRIGGER, Pace, StreamJob

THRESHOLDS = (25_000, 100_000)


def first_crossings(bookings: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the first transaction time at which each claim's running total of `cents` reaches each threshold."""
    hour_bucket = "unix_date(date(trans_ts)) * 24 + hour(trans_ts)"
    crossings_df = (
        with_running_total(bookings, ["clm_num"], "trans_ts", hour_bucket, "cents")
        .selectExpr(
            "*", *aliased_sql(threshold=f"explode(array({literals(thresholds)}))")
        )
        .filter("running_total >= threshold * 100L")
        .groupBy("clm_num", "threshold")
        .agg(
            *aliased_columns(
                alert_ts="min(trans_ts)",
                cents_incurred_at_alert="min_by(running_total, trans_ts)",
                cents_incurred_now="max(key_total)",
            )
        )
    )
    return publish(crossings_df)


def stream_large_loss_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Maintain a table of when each claim, across all products, first reached each reporting threshold.

    A late transaction can move or retract an alert, so the claims in each micro-batch are recomputed from
    their full history. That history is persisted in a ledger table, which has no per-claim size limit.
    """
    job = StreamJob(spark, "large_loss_alerts", output, pace)
    ledger = job.table("bookings", order=["clm_num"])
    alerts = job.table("alerts", ["clm_num"])
    bookings_df = (
        job.read(folder, CLAIMS_TABLE)
        .filter(f"clm_num IS NOT NULL AND trans_ts IS NOT NULL AND {NOT_VOID}")
        .selectExpr("clm_num", "trans_ts", *aliased_sql(cents=source_cents(INCURRED)))
    )

    def process_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        totals_df = batch_df.groupBy("clm_num", "trans_ts").agg(
            *aliased_columns(cents="sum(cents)")
        )
        append_and_recompute(
            ledger,
            alerts,
            totals_df,
            batch_id,
            partial(first_crossings, thresholds=thresholds),
        )

    job.run(bookings_df, process_batch, alerts)
    return alerts.read()
