"""Audits for policy terms that violate the exhibits' assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.expressions import aliased_columns, aliased_sql
from ratewright.operators.intervals import interval_join
from ratewright.operators.reshape import unpivot_columns
from ratewright.operators.sizing import reduce_by_key
from ratewright.plans.attributes import ATTRIBUTES
from ratewright.plans.book import Book
from ratewright.plans.vehicles import get_term_spans
from ratewright.sources.schemas import VEHICLE_SCHEMA
from ratewright.study import STUDY, Study

# Attributes passed through unchanged from the vehicle table to the exhibits.
SOURCE_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name in VEHICLE_SCHEMA)


def overlapping_terms(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Find pairs of overlapping terms within a policy. A loss during the overlap attaches to both.

    Two terms overlap exactly when one starts inside the other. An interval join on start dates finds
    each pair once and avoids comparing terms that are far apart.
    """
    terms = get_term_spans(Book(spark, folder, study).scoped)
    later_terms = terms.selectExpr(
        "pol_num",
        "pol_pk AS later_pk",
        "start_dt AS overlap_start",
        "expiry_dt AS later_expiry",
    )
    date_range = (study.start, study.valuation_date)
    return (
        interval_join(
            later_terms,
            terms,
            ["pol_num"],
            "overlap_start",
            "start_dt",
            "expiry_dt",
            span=date_range,
            spread=["later_pk"],
        )
        .filter("overlap_start > start_dt OR later_pk > pol_pk")
        .selectExpr(
            "pol_num",
            "least(pol_pk, later_pk) AS pol_pk_a",
            "greatest(pol_pk, later_pk) AS pol_pk_b",
            "overlap_start",
            "least(expiry_dt, later_expiry) AS overlap_end",
        )
        .selectExpr(
            "*", *aliased_sql(overlap_days="datediff(overlap_end, overlap_start)")
        )
    )


def attribute_conflicts(
    spark: SparkSession, folder: str, study: Study = STUDY
) -> DataFrame:
    """Find terms whose vehicles have conflicting attribute values. The exhibits show only the maximum value."""
    vehicles = (
        Book(spark, folder, study)
        .scoped.filter("pol_pk IS NOT NULL")
        .select("pol_pk", *SOURCE_ATTRIBUTES)
    )
    return reduce_by_key(
        vehicles, "pol_pk", _find_attribute_conflicts, fan_out=len(SOURCE_ATTRIBUTES)
    )


def _find_attribute_conflicts(vehicles: DataFrame) -> DataFrame:
    unpivoted = unpivot_columns(
        vehicles,
        ["pol_pk"],
        {name: name for name in SOURCE_ATTRIBUTES},
        "attribute",
        "value",
    )
    return (
        unpivoted.groupBy("pol_pk", "attribute", "value")
        .count()
        .groupBy("pol_pk", "attribute")
        .agg(
            *aliased_columns(
                distinct_values="count(value)",
                kept_value="max(value)",
                vehicles="sum(count)",
                overridden="sum(if(value IS NULL, 0, count)) - max_by(count, value)",
            )
        )
        .filter("distinct_values > 1")
    )
