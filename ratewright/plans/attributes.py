"""Vehicle rating attributes and their aggregation to the policy term."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ratewright import codes
from ratewright.functions.expressions import (
    aliased_columns,
    literal,
    aliased_sql,
    recode,
    starts_with_any,
)
from ratewright.operators.joins import join_aggregate

# The dimension columns of both exhibits, in column order.
ATTRIBUTES = (
    "agency",
    "ho_companion",
    "homeowner",
    "bi_lmt",
    "singlemulticar",
    "pri_tenure",
    "pri_bi",
    "max_exp",
    "fincl_resp_grp",
    "undwrtg_tier",
    "comp_dscnt_typ",
    "full_cvg_flg",
    "mrrd_flg",
    "paid_in_full_dscnt_flg",
    "advd_qte_dscnt_flg",
    "edoc_dscnt_apld_flg",
    "afnty_rt_grp",
    "contns_ins_stat",
    "pay_pln",
    "ppa_cnt",
    "expcat",
    "bi",
    "uim_stack",
    "terr",
    "grgng_zip_cd",
)

# Term-level attributes: the weighted vehicle row count and the territory of the first vehicle.
TERM_LEVEL_AGGREGATES = {
    "ppa_cnt": "sum(copies)",
    "terr": "min_by(terrty_cd, veh_unit_pk)",
}

LIMIT_DEPENDENT_ATTRIBUTES = frozenset({"bi", "bi_lmt"})
SALES_DEPENDENT_ATTRIBUTES = frozenset({"agency", "ppa_cnt"})

IS_DIRECT = f"final_bus_src = {literal(codes.DIRECT_SALES)}"


def _label_bands(bands: Mapping[str, Sequence[str]]) -> dict[str, Sequence[str]]:
    return {codes.BAND_LABELS[band]: members for band, members in bands.items()}


# Rating classes derived from the vehicle row alone. Despite its name, lps_day_ct holds the prior limit.
VEHICLE_CLASSES = {
    "ho_companion": recode(
        "ho_lvl_typ", codes.COMPANION_CLASSES, literal(codes.NO_COMPANION)
    ),
    "homeowner": f"if({starts_with_any('ho_lvl_typ', codes.HOMEOWNER_PREFIXES)}, 'Y', 'N')",
    "singlemulticar": f"if({starts_with_any('drv_veh_combo', codes.SINGLE_CAR_PREFIXES)}, 'SINGLE', 'MULTI')",
    "pri_tenure": recode("lps_day_ct", codes.LIMIT_BANDS),
    "pri_bi": recode(
        "pri_bi_lmt_cat", _label_bands(codes.PRIOR_LIMIT_BANDS), "pri_bi_lmt_cat"
    ),
    "max_exp": recode(
        "max_drv_exp_grp", _label_bands(codes.EXPERIENCE_BANDS), "max_drv_exp_grp"
    ),
}


def with_vehicle_classes(vehicles: DataFrame) -> DataFrame:
    return vehicles.selectExpr("*", *aliased_sql(VEHICLE_CLASSES))


def get_max_bi_limit(coverages: DataFrame) -> DataFrame:
    """Return the maximum bodily injury limit per vehicle. Limits are compared as strings, not as amounts."""
    return coverages.groupBy("veh_unit_pk").agg(
        *aliased_columns(bi="max(if(cvg_cd = 'BI', lmt_1_desc, NULL))")
    )


def with_bi_limit(vehicles: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the limit `bi` and its band `bi_lmt`. An unknown or missing limit defaults to the low band."""
    band_expr = recode(
        "bi", _label_bands(codes.LIMIT_BANDS), literal(codes.BAND_LABELS["Low"])
    )
    return join_aggregate(vehicles, limits, "veh_unit_pk").selectExpr(
        "*", *aliased_sql(bi_lmt=band_expr)
    )


def count_sales_rows(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Count sales-source rows by vehicle and `extra_keys`, and flag whether any or all are direct sales.

    The exhibits count a vehicle once per sales-source row. Using the count as a weight gives
    the same results as joining the rows, and avoids join fan-out on hot vehicle keys.
    """
    direct_count_expr = f"count_if({IS_DIRECT})"
    agg_exprs = aliased_columns(
        copies="count(*)",
        any_direct=f"{direct_count_expr} > 0",
        only_direct=f"{direct_count_expr} = count(*)",
    )
    return sales.groupBy("veh_unit_pk", *extra_keys).agg(*agg_exprs)


def with_sales_attributes(vehicles: DataFrame, sales_counts: DataFrame) -> DataFrame:
    """Add `copies`, which is at least 1, and `agency`, the maximum agency name across the vehicle's sales rows."""
    agency_expr = f"greatest(if(any_direct, {literal(codes.DIRECT_SALES)}, NULL), if(only_direct, NULL, agcy_name))"
    joined = join_aggregate(vehicles, sales_counts, "veh_unit_pk")
    sales_exprs = aliased_sql(copies="coalesce(copies, 1)", agency=agency_expr)
    return joined.selectExpr("* EXCEPT (copies, any_direct, only_direct)", *sales_exprs)


def aggregate_attributes(
    vehicles: DataFrame, keys: Sequence[str], attribute_names: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key, taking the maximum of each attribute not in `TERM_LEVEL_AGGREGATES`."""
    return vehicles.groupBy(*keys).agg(
        *aliased_columns(
            {
                name: TERM_LEVEL_AGGREGATES.get(name, f"max({name})")
                for name in attribute_names
            }
        )
    )


def get_anchor_terms(vehicles: DataFrame) -> DataFrame:
    """Return the lowest term key per policy number. That term's experience category applies to all the policy's terms."""
    return vehicles.groupBy("pol_num").agg(
        *aliased_columns(anchor_pol_pk="min(pol_pk)")
    )
