"""Source table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from ratewright.functions.expressions import literal
from ratewright.study import STUDY, Study

Schema = Mapping[str, str]

MONEY = "decimal(12,2)"

VEHICLE_TABLE = "pol_vehicle"
COVERAGE_TABLE = "pol_cvg"
SALES_TABLE = "pol_vehicleraw"
CLAIMS_TABLE = "t_loss_reserve"

VEHICLE_SCHEMA = {
    "veh_unit_pk": "bigint",
    "pol_pk": "bigint",
    "pol_num": "string",
    "co_cd": "string",
    "veh_seq_num": "int",
    "orgl_pol_eff_dt": "date",
    "cur_term_eff_dt": "date",
    "pol_state_eff_dt": "date",
    "row_xptn_dt": "date",
    "src_updt_dt": "date",
    "agcy_name": "string",
    "agcy_cd": "string",
    "prdcr_cd": "string",
    "pol_stat": "string",
    "pol_term": "int",
    "drv_veh_combo": "string",
    "paid_in_full_dscnt_flg": "string",
    "fincl_resp_grp": "string",
    "undwrtg_tier": "string",
    "comp_dscnt_typ": "string",
    "ho_lvl_typ": "string",
    "full_cvg_flg": "string",
    "mrrd_flg": "string",
    "advd_qte_dscnt_flg": "string",
    "edoc_dscnt_apld_flg": "string",
    "afnty_rt_grp": "string",
    "lps_day_ct": "string",
    "contns_ins_stat": "string",
    "most_rcnt_carr_tenure_len": "string",
    "pri_bi_lmt_cat": "string",
    "pri_carr_cat": "string",
    "max_drv_exp_grp": "string",
    "pay_pln": "string",
    "mnths_with_prac": "string",
    "terrty_cd": "string",
    "grgng_zip_cd": "string",
    "rcf_rnwl_cap_fctr": "string",
}

COVERAGE_SCHEMA = {
    "veh_unit_pk": "bigint",
    "cvg_cd": "string",
    "full_term_prmm_total": MONEY,
    "cntrbt_to_prmm_flg": "string",
    "lmt_1_desc": "string",
}

SALES_SCHEMA = {"veh_unit_pk": "bigint", "final_bus_src": "string"}

CLAIMS_SCHEMA = {
    "pol_num": "string",
    "clm_num": "bigint",
    "acc_mo": "int",
    "loss_dt": "date",
    "rsv_stat": "string",
    "loss_paid": MONEY,
    "reserve_change": MONEY,
    "recovery": MONEY,
    "peril_desc": "string",
    "cvg_cd": "string",
    "prod_cd": "string",
    "co_cd": "string",
    "policy_state": "string",
    "prmy_acc_cause": "string",
    "void_flg": "string",
    "trans_ts": "timestamp_ntz",
}

# The column in each table that records when a row was last updated in the source system.
RECORDED_AT_COLUMNS = {VEHICLE_TABLE: "src_updt_dt", CLAIMS_TABLE: "trans_ts"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def source_schemas(study: Study = STUDY) -> dict[str, Schema]:
    """Return the schema of every table that a study reads, keyed by logical table name."""
    return {
        VEHICLE_TABLE: VEHICLE_SCHEMA,
        COVERAGE_TABLE: COVERAGE_SCHEMA,
        SALES_TABLE: SALES_SCHEMA,
        **{
            table.name: {"veh_unit_pk": "bigint", table.amount: MONEY}
            for table in study.onlevel_tables
        },
        CLAIMS_TABLE: CLAIMS_SCHEMA,
    }


def vehicle_detail_tables(study: Study = STUDY) -> list[str]:
    """Return the names of the vehicle table's child tables."""
    return [
        COVERAGE_TABLE,
        SALES_TABLE,
        *(table.name for table in study.onlevel_tables),
    ]


def was_recorded_before(table_name: str, cutoff_date: date) -> str:
    """Return a SQL predicate for rows recorded strictly before `cutoff_date`. Rows with a null date always match."""
    return f"({RECORDED_AT_COLUMNS[table_name]} IS NULL OR {RECORDED_AT_COLUMNS[table_name]} < {literal(cutoff_date)})"


def schema_to_ddl(schema: Schema) -> str:
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())


def validate_schema(table_name: str, df: DataFrame, schema: Schema) -> None:
    """Raise `SchemaError` if a schema column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in schema.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: " + "; ".join(mismatches))
