"""Streaming jobs on the reserve records of the claims system."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import INCURRED, money, publish, source_cents
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
)
from ratewright.operators.joins import KeyFilter, key_join, repeat_rows
from ratewright.parallel import run_concurrently
from ratewright.plans import claims
from ratewright.plans.attachment import (
    POLICY_PERIOD_KEYS,
    aggregate_periods_by_loss_date,
    join_daily_aggregates,
)
from ratewright.plans.book import Book
from ratewright.sources.schemas import CLAIMS_SCHEMA, CLAIMS_TABLE
from ratewright.sources.scratch import held, materialize
from ratewright.sources.versioned import BatchId
from ratewright.streaming.runner import CATCH_UP_TRIGGER, Pace, StreamJob
from ratewright.study import STUDY, Study


def stream_claims_landing(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Deduplicate in-scope reserve records into the landing table and return the table.

    The landing table is the job's only state, so duplicates are dropped however late they arrive.
    It is sorted by claim, and each micro-batch is compared only with existing records for its claims.
    """
    job = StreamJob(spark, "claims_landing", output, pace)
    landing_table = job.table(CLAIMS_TABLE, order=["clm_num"])

    def append_new_records(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not landing_table.batches():
            landing_table.apply(batch_df.distinct(), batch_id)
            return
        with held(batch_df.distinct(), "arrived") as incoming_df:
            existing_df = KeyFilter(
                incoming_df, ["clm_num", "trans_ts"], null_safe=True
            ).apply(landing_table.read())
            landing_table.apply(
                key_join(
                    incoming_df,
                    existing_df,
                    list(CLAIMS_SCHEMA),
                    "left_anti",
                    null_safe=True,
                ),
                batch_id,
            )

    job.run(
        job.read(folder, CLAIMS_TABLE).filter(claims.in_scope(study)),
        append_new_records,
        landing_table,
    )
    return landing_table.read()


def stream_claim_features(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally update each claim feature's losses and closed-without-payment flag."""
    job = StreamJob(spark, "claim_features", output, pace)
    records_df = claims.filter_reserve_records(job.read(folder, CLAIMS_TABLE), study)
    features_df = claims.aggregate_features(records_df, last_trans_ts="max(trans_ts)")
    output_df = features_df.select(
        *claims.FEATURE_KEYS, *claims.FEATURE_AGGREGATES, "cwop_cnt", "last_trans_ts"
    )
    return job.keep_current(output_df, claims.FEATURE_KEYS)


def stream_claim_attach(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Join each incoming record to the policy term covering its loss date, or route it to a review table.

    Coverage periods are materialized at startup, sorted by policy, and each micro-batch reads only
    the periods for its policies. Returns the union of the covered and review tables.
    """
    job = StreamJob(spark, "claim_attach", output, pace)
    periods_df = (
        Book(spark, folder, study)
        .scoped.groupBy(*POLICY_PERIOD_KEYS)
        .agg(*aliased_columns(pol_pk="max(pol_pk)"))
    )
    periods_df = materialize(periods_df.orderBy(*POLICY_PERIOD_KEYS), "cover")
    routes = {"covered": job.table("covered"), "NOT covered": job.table("review")}

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Duplicate records would get the same salt, so collapse them into one row with a count.
        with held(
            batch_df.groupBy(*batch_df.columns).agg(
                *aliased_columns(copies="count(*)")
            ),
            "arrived",
        ) as incoming_df:
            batch_periods_df = KeyFilter(incoming_df, ["pol_num"]).apply(periods_df)
            coverage_df = aggregate_periods_by_loss_date(
                incoming_df,
                batch_periods_df,
                study,
                matches="count(*)",
                pol_pk=claims.LATEST_TERM,
            )
            columns = (
                *incoming_df.columns,
                *aliased_sql(covered="matches IS NOT NULL"),
                "pol_pk",
            )
            with held(
                join_daily_aggregates(incoming_df, coverage_df, incoming_df).selectExpr(
                    *columns
                ),
                "tagged",
            ) as tagged_df:
                expanded_df = repeat_rows(tagged_df, "copies", batch_df.columns)
                writes = {
                    predicate: partial(
                        table.apply, expanded_df.filter(predicate), batch_id
                    )
                    for predicate, table in routes.items()
                }
                run_concurrently(spark, **writes)

    records_df = claims.filter_reserve_records(job.read(folder, CLAIMS_TABLE), study)
    projected_df = records_df.selectExpr(
        "pol_num",
        "clm_num",
        "loss_dt",
        "trans_ts",
        "cvg",
        *aliased_sql(incurred=money(INCURRED)),
    )
    job.run(projected_df, route_batch, *routes.values())
    return routes["covered"].read().unionByName(routes["NOT covered"].read())


def stream_weekly_bookings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    window_days: int = 7,
) -> DataFrame:
    """Aggregate payments, reserve movements and recoveries per product over windows that slide by one day.

    Booking timestamps are in local time, so the windows use dates to avoid time zone shifts.
    """
    job = StreamJob(spark, "weekly_bookings", output, pace)
    source_columns = {
        "cents_paid": "loss_paid",
        "cents_reserved": "reserve_change",
        "cents_recovered": "recovery",
    }
    keys = ["window_start", "prod_cd"]
    window_totals_df = (
        job.read(folder, CLAIMS_TABLE)
        .filter(f"trans_ts IS NOT NULL AND {claims.NOT_VOID}")
        .selectExpr(
            "prod_cd",
            *aliased_sql(
                {name: source_cents(column) for name, column in source_columns.items()},
                day="date(trans_ts)",
            ),
        )
        .selectExpr(
            "*", *aliased_sql(days_back=f"explode(sequence(0, {window_days - 1}))")
        )
        .selectExpr("*", *aliased_sql(window_start="date_sub(day, days_back)"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                bookings="count(*)",
                **apply_template("sum(coalesce({}, 0))", source_columns),
            )
        )
    )
    return job.keep_current(publish(window_totals_df), keys)
