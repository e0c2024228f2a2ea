"""Loss and exposure reconciliation between the source rows and the exhibits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import INCURRED, exposure_units, from_units, money_sum
from ratewright.functions.dates import accident_quarter, year_of_quarter
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    case_when,
    literal,
    aliased_sql,
)
from ratewright.operators.intervals import explode_interval_boundaries
from ratewright.operators.reshape import union_all
from ratewright.plans import attributes, claims
from ratewright.plans.attachment import join_daily_aggregates
from ratewright.plans.book import Book
from ratewright.plans.exhibits import PERIOD_EXPOSURE
from ratewright.plans.quarterly import filter_claims_with_premium, slice_by_quarter
from ratewright.plans.vehicles import is_earning
from ratewright.sources.schemas import VEHICLE_TABLE
from ratewright.study import STUDY, Study


def policy_state_on(
    loss_dates: DataFrame, vehicles: DataFrame, study: Study
) -> DataFrame:
    """Return each policy's state as of each of its loss dates, based on the unfiltered vehicle table.

    Starts, expiries and loss dates are aggregated to one row per policy and day, and a running window
    resolves all loss dates in one pass. The number of calendar days bounds each policy's window partition.
    """
    boundary_events = explode_interval_boundaries(
        vehicles, "pol_state_eff_dt", "row_xptn_dt", "loss_dt"
    ).selectExpr(
        "pol_num",
        "loss_dt",
        *aliased_sql(
            is_loss="false",
            any_step="if(pol_state_eff_dt < row_xptn_dt, step, 0)",
            cover_step=f"if({is_earning(study)}, step, 0)",
            expiring="if(step < 0 AND row_xptn_dt IS NOT NULL, veh_unit_pk, NULL)",
        ),
        "pol_pk",
    )
    daily_events = (
        union_all(
            [
                boundary_events,
                loss_dates.selectExpr(
                    "pol_num", "loss_dt", *aliased_sql(is_loss="true")
                ),
            ]
        )
        .filter("pol_num IS NOT NULL")
        .groupBy("pol_num", "loss_dt")
        .agg(
            *aliased_columns(
                apply_template("sum({})", ["any_step", "cover_step"]),
                is_loss="max(is_loss)",
                expires="count(expiring) > 0",
                expiring_term="max_by(pol_pk, expiring)",
            )
        )
    )
    running_window = "OVER (PARTITION BY pol_num ORDER BY loss_dt)"
    state_exprs = aliased_sql(
        known="count(any_step) OVER (PARTITION BY pol_num) > 0",
        any_in_force=f"sum(any_step) {running_window} > 0",
        covered=f"sum(cover_step) {running_window} > 0",
        last_expiry=f"max(if(expires, loss_dt, NULL)) {running_window}",
        last_term=f"max_by(expiring_term, if(expires, loss_dt, NULL)) {running_window}",
    )
    return (
        daily_events.selectExpr("pol_num", "loss_dt", "is_loss", *state_exprs)
        .filter("is_loss")
        .drop("is_loss")
    )


def unattached_claims(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Find claim features excluded from the exhibits because no coverage period was in force, with the reason.

    Losses outside all coverage periods also include the most recently expired term and the days since it expired.
    """
    book = Book(spark, folder, study)
    features = book.features.select(*claims.FEATURE_KEYS, "inc_loss")
    policy_state = policy_state_on(book.records, book.table(VEHICLE_TABLE), study)
    reason_conditions = {
        "missing_key": "pol_num IS NULL OR loss_dt IS NULL",
        "unknown_policy": "NOT known",
        "excluded_term": "any_in_force",
    }
    last_term_exprs = {
        "last_pol_pk": "last_term",
        "days_since_cover": "datediff(loss_dt, last_expiry)",
    }
    return (
        join_daily_aggregates(features, policy_state, book.records)
        .filter("covered IS NOT TRUE")
        .selectExpr(
            "*",
            *aliased_sql(
                reason=case_when(reason_conditions.items(), "'outside_cover'")
            ),
        )
        .selectExpr(
            *features.columns,
            "reason",
            *aliased_sql(
                {
                    name: f"if(reason = 'outside_cover', {expr}, NULL)"
                    for name, expr in last_term_exprs.items()
                }
            ),
        )
    )


def loss_reconciliation(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Reconcile incurred loss from the in-scope records to Exhibit 2, by accident year and coverage.

    In every row, scoped - unmapped - unattached + overcounted - no_premium = in_exhibit.
    """
    book = Book(spark, folder, study)
    records = book.records.selectExpr(
        "*", *aliased_sql(yyyyqt=accident_quarter("acc_mo"), loss=INCURRED)
    )
    daily_losses = (
        records.filter(claims.IS_MAPPED)
        .groupBy(*claims.DAY_KEYS)
        .agg(*aliased_columns(loss=money_sum("loss")))
    )
    matches = claims.join_claims_to_periods(daily_losses, book.periods, study)
    match_counts = matches.groupBy(*daily_losses.columns).agg(
        *aliased_columns(periods="count(*)")
    )
    term_losses = matches.groupBy(*claims.TERM_QUARTER_KEYS).agg(
        *aliased_columns(loss=money_sum("loss"))
    )

    # Count all mapped loss as unattached, then subtract the loss that matches a period.
    mapped_loss_expr = f"if({claims.IS_MAPPED}, loss, 0)"
    entries = [
        (
            records,
            {
                "scoped": "loss",
                "unmapped": f"loss - {mapped_loss_expr}",
                "unattached": mapped_loss_expr,
            },
        ),
        (match_counts, {"unattached": "-loss", "overcounted": "loss * (periods - 1)"}),
        (term_losses, {"no_premium": "loss"}),
        (
            filter_claims_with_premium(term_losses, book.earning, study),
            {"no_premium": "-loss", "in_exhibit": "loss"},
        ),
    ]
    ledger = union_all(
        df.selectExpr("yyyyqt", "cvg", *aliased_sql(amount_exprs))
        for df, amount_exprs in entries
    )
    grouped = ledger.groupBy(
        *aliased_columns(accident_year=year_of_quarter("yyyyqt")), "cvg"
    )
    return grouped.agg(
        *aliased_columns(apply_template(money_sum("{}"), ledger.columns[2:]))
    )


def exposure_reconciliation(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Reconcile each term's exposure between the exhibits, and report how much duplicate source rows add.

    Exhibit 1 also counts the days before the first quarter and rounds to five decimal places, while
    Exhibit 2 rounds each quarterly slice to four.
    """
    book = Book(spark, folder, study)
    periods = (
        attributes.with_sales_attributes(book.earning, book.sales)
        .groupBy("pol_pk", "pol_state_eff_dt", "end_dt", "year_days")
        .agg(*aliased_columns(copies="sum(copies)", vehicles="count(*)"))
    )
    days_before_start = f"greatest(datediff(least(end_dt, {literal(study.start)}), pol_state_eff_dt), 0)"
    exposure_exprs = {
        "term": f"{PERIOD_EXPOSURE} * copies",
        "repeated": f"{PERIOD_EXPOSURE} * (copies - vehicles)",
        "early": f"{exposure_units(days_before_start, 'year_days', 5)} * copies",
    }
    components = [
        periods.selectExpr("pol_pk", *aliased_sql(exposure_exprs)),
        slice_by_quarter(periods, study).selectExpr(
            "pol_pk", *aliased_sql(sliced="ticks_ee * copies")
        ),
    ]
    totals = (
        union_all(components)
        .groupBy("pol_pk")
        .agg(
            *aliased_columns(
                apply_template("coalesce(sum({}), 0)", [*exposure_exprs, "sliced"])
            )
        )
    )
    return totals.selectExpr(
        "pol_pk",
        *aliased_sql(
            ee_term=from_units("term", 5),
            ee_repeated=from_units("repeated", 5),
            ee_quarters=from_units("sliced", 4),
            ee_before_start=from_units("early", 5),
            ee_rounding=from_units("term - early - 10 * sliced", 5),
        ),
    )
