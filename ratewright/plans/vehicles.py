"""Vehicle scope filters, earning periods and coverage periods."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright import codes
from ratewright.functions.dates import year_length
from ratewright.functions.expressions import (
    aliased_columns,
    literal,
    aliased_sql,
    is_in,
)
from ratewright.study import Study

# Composite key of a coverage period, which is the grain of Exhibit 1.
PERIOD_KEYS = (
    "pol_num",
    "pol_pk",
    "orgl_pol_eff_dt",
    "cur_term_eff_dt",
    "pol_state_eff_dt",
    "row_xptn_dt",
    "end_dt",
)

# Start date (inclusive) and end date (exclusive) of a vehicle's coverage.
COVER_DATE_COLUMNS = ("pol_state_eff_dt", "row_xptn_dt")

HAS_TERM_KEYS = "pol_num IS NOT NULL AND pol_pk IS NOT NULL"
IS_COVERED = (
    f"{is_in('pol_stat', codes.COVERED_STATUSES)} AND pol_state_eff_dt < row_xptn_dt"
)


def in_scope(study: Study) -> str:
    """Return a SQL predicate for covered rows that expire on or after the study's earliest expiry."""
    return f"{IS_COVERED} AND row_xptn_dt >= {literal(study.earliest_expiry)}"


def is_earning(study: Study) -> str:
    """Return a SQL predicate for in-scope rows that took effect before the valuation date."""
    return f"{in_scope(study)} AND pol_state_eff_dt < {literal(study.valuation_date)}"


def get_earning_vehicles(vehicles: DataFrame, study: Study) -> DataFrame:
    """Filter to rows that earn premium, adding `end_dt` (earning end date) and `year_days` (days per car-year)."""
    end_date_expr = f"least({literal(study.valuation_date)}, row_xptn_dt)"
    return vehicles.filter(is_earning(study)).selectExpr(
        "*",
        *aliased_sql(end_dt=end_date_expr, year_days=year_length("cur_term_eff_dt")),
    )


def get_cover_periods(earning_vehicles: DataFrame) -> DataFrame:
    """Return the coverage periods that claims are joined to, one per Exhibit 1 row.

    A vehicle added mid-term creates a second, overlapping period for the same term.
    Coverage runs to expiry, even past the valuation date.
    """
    return (
        earning_vehicles.select(*PERIOD_KEYS)
        .distinct()
        .select("pol_num", "pol_pk", *COVER_DATE_COLUMNS)
    )


def get_term_spans(vehicles: DataFrame) -> DataFrame:
    """Return the earliest start date and latest expiry date across each policy term's vehicles."""
    terms = vehicles.filter(HAS_TERM_KEYS).groupBy("pol_num", "pol_pk")
    return terms.agg(
        *aliased_columns(start_dt="min(pol_state_eff_dt)", expiry_dt="max(row_xptn_dt)")
    )
