"""Exhibit 1: exposure and premium per coverage period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratewright.functions.amounts import exposure_units, from_units
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
)
from ratewright.operators.joins import salted_join
from ratewright.plans.attributes import (
    ATTRIBUTES,
    LIMIT_DEPENDENT_ATTRIBUTES,
    SALES_DEPENDENT_ATTRIBUTES,
    TERM_LEVEL_AGGREGATES,
)
from ratewright.plans.premium import period_sum_exprs
from ratewright.plans.vehicles import PERIOD_KEYS
from ratewright.study import Study

# Exposure for a full earning period, in units of 1e-5 car-years.
PERIOD_EXPOSURE = exposure_units("datediff(end_dt, pol_state_eff_dt)", "year_days", 5)

# Vehicle count for each exposure column. A coverage's count is null when no vehicle has that coverage.
EXPOSED_VEHICLES = {
    "ee_total": "copies",
    "ee_coll": "nullif(insured_coll, 0)",
    "ee_pd": "nullif(insured_pd, 0)",
}

# Exhibit 1 has a placeholder column for each claim measure and scope; "pol" is all coverages combined.
CLAIM_SCOPES = ("pd", "coll", "pol")
RESERVED_MEASURES = {"rpt_cnt": "INT", "rptxcwop": "INT", "loss": "DOUBLE"}

# Period-level aggregates of vehicle attributes, sufficient for a later rollup to term level.
PERIOD_ATTRIBUTES = {
    **apply_template(
        "max({})", [name for name in ATTRIBUTES if name not in TERM_LEVEL_AGGREGATES]
    ),
    "georegion": "max_by(georegion, struct(grgng_zip_cd, georegion))",
    "veh_unit_pk": "min(veh_unit_pk)",
    "terrty_cd": TERM_LEVEL_AGGREGATES["terr"],
}

# Period keys and attributes that depend only on the vehicle table.
CARRIED_COLUMNS = (
    *PERIOD_KEYS,
    "year_days",
    *(
        name
        for name in PERIOD_ATTRIBUTES
        if name
        not in {"veh_unit_pk", *LIMIT_DEPENDENT_ATTRIBUTES, *SALES_DEPENDENT_ATTRIBUTES}
    ),
)


def aggregate_by_period(
    weighted_vehicles: DataFrame, study: Study, **extra_aggs: str
) -> DataFrame:
    """Aggregate weighted vehicles to one row per coverage period, including any `extra_aggs`."""
    # Put the term key first: string aggregates use sort-based aggregation, and numeric keys sort fastest.
    keys = dict.fromkeys(["pol_pk", *PERIOD_KEYS, "year_days"])
    return weighted_vehicles.groupBy(*keys).agg(
        *aliased_columns(period_sum_exprs(study.premium_parts, study), **extra_aggs)
    )


def compute_earned_by_period(
    periods: DataFrame, study: Study, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return each period's keys and `attributes`, followed by exposure, earned premium and on-level premium."""
    parts = study.premium_parts
    earned_exprs = {
        name: from_units(f"exposure * {vehicle_count}", 5)
        for name, vehicle_count in EXPOSED_VEHICLES.items()
    }
    earned_exprs.update(
        {f"ep_{part}": f"annual_{part} * (exposure / 1E5)" for part in parts}
    )
    if study.onlevel_tables:
        for part in parts:
            product = f"CAST(cents_onlevel_{part} AS DECIMAL(18, 0)) * CAST(exposure AS DECIMAL(12, 0))"
            earned_exprs[f"olep_{part}"] = from_units(product, 7, precision=28)
    return periods.selectExpr("*", *aliased_sql(exposure=PERIOD_EXPOSURE)).selectExpr(
        *aliased_sql(
            {**apply_template("{}", [*PERIOD_KEYS, *attributes]), **earned_exprs}
        )
    )


def build_term_exhibit(
    periods: DataFrame, terms: DataFrame, census: DataFrame, study: Study
) -> DataFrame:
    """Build Exhibit 1 from periods with `PERIOD_ATTRIBUTES` and terms with `TERM_LEVEL_AGGREGATES`.

    `census` is any cheap-to-compute DataFrame with one row per vehicle, used to detect skewed term keys.
    """
    enriched_periods = salted_join(
        periods,
        terms,
        ["pol_pk"],
        "left",
        spread=PERIOD_KEYS,
        census=census,
        null_safe=True,
    )
    earned = compute_earned_by_period(
        enriched_periods, study, [*ATTRIBUTES, "georegion"]
    )
    placeholder_exprs = [
        f"CAST(NULL AS {data_type}) AS {measure}_{scope}"
        for measure, data_type in RESERVED_MEASURES.items()
        for scope in CLAIM_SCOPES
    ]
    return earned.selectExpr("* EXCEPT (georegion)", *placeholder_exprs, "georegion")
