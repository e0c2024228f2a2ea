"""Quarantine source rows that the exhibits would silently drop or misstate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright import codes
from ratewright.functions.expressions import case_when, literal, aliased_sql, is_in
from ratewright.parallel import run_concurrently
from ratewright.sources import schemas
from ratewright.sources.scratch import create_scratch_folder
from ratewright.sources.tables import read_validated_table, write_table

KNOWN_STATUSES = (*codes.COVERED_STATUSES, *codes.UNCOVERED_STATUSES)

# A vehicle row is reported under every rule it violates.
VEHICLE_RULES = {
    "missing_key": "pol_pk IS NULL OR pol_num IS NULL",
    "missing_date": "cur_term_eff_dt IS NULL OR pol_state_eff_dt IS NULL OR row_xptn_dt IS NULL",
    "empty_period": "pol_state_eff_dt >= row_xptn_dt",
    "long_period": "datediff(row_xptn_dt, pol_state_eff_dt) >= 1000",
    "starts_before_term": "pol_state_eff_dt < cur_term_eff_dt",
    "bad_term": "pol_term IS NULL OR pol_term <= 0",
    "unknown_status": f"{is_in('pol_stat', KNOWN_STATUSES)} IS NOT TRUE",
}

# A reserve record is reported under the first rule it violates.
CLAIM_RULES = {
    "missing_key": "pol_num IS NULL OR clm_num IS NULL",
    "untidy_policy_number": "pol_num = '' OR pol_num RLIKE '[^A-Z0-9]'",
    "missing_date": "acc_mo IS NULL OR loss_dt IS NULL OR trans_ts IS NULL",
    "bad_month": "NOT (acc_mo BETWEEN 100000 AND 999999 AND acc_mo % 100 BETWEEN 1 AND 12)",
    "month_mismatch": "acc_mo != year(loss_dt) * 100 + month(loss_dt)",
    "booked_before_loss": "date(trans_ts) < loss_dt",
}


def quarantine_rows(
    df: DataFrame, reason_column: str, reason_expr: str, output: str, table_name: str
) -> DataFrame:
    """Split rows into the tables `clean/<table_name>` and `quarantine/<table_name>`, and return the latter.

    `reason_expr` is null for valid rows. Quarantined rows keep all columns, plus its value in `reason_column`.
    """
    flagged = df.selectExpr("*", *aliased_sql({reason_column: reason_expr}))
    written_tables = run_concurrently(
        df.sparkSession,
        clean=lambda: write_table(
            flagged.filter(f"{reason_column} IS NULL").drop(reason_column),
            f"{output}/clean",
            table_name,
        ),
        quarantine=lambda: write_table(
            flagged.filter(f"{reason_column} IS NOT NULL"),
            f"{output}/quarantine",
            table_name,
        ),
    )
    return written_tables["quarantine"]


def vehicle_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid vehicle rows to separate tables, and return one row per rule violation."""
    vehicles = read_validated_table(
        spark, folder, schemas.VEHICLE_TABLE, schemas.VEHICLE_SCHEMA
    )
    violations_sql = ", ".join(
        f"if({rule}, {literal(reason)}, NULL)" for reason, rule in VEHICLE_RULES.items()
    )
    reasons_expr = f"split(nullif(concat_ws(',', {violations_sql}), ''), ',')"
    quarantined = quarantine_rows(
        vehicles,
        "reasons",
        reasons_expr,
        output or create_scratch_folder(spark, "quarantine"),
        schemas.VEHICLE_TABLE,
    )
    return quarantined.selectExpr(
        "veh_unit_pk", "explode(reasons) AS reason", "pol_pk", "pol_num"
    )


def claims_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid reserve records separately, and return the invalid ones with their first violation."""
    reserves = read_validated_table(
        spark, folder, schemas.CLAIMS_TABLE, schemas.CLAIMS_SCHEMA
    )
    reason_expr = case_when(CLAIM_RULES.items())
    quarantined = quarantine_rows(
        reserves,
        "reason",
        reason_expr,
        output or create_scratch_folder(spark, "quarantine"),
        schemas.CLAIMS_TABLE,
    )
    return quarantined.select(
        "pol_num", "clm_num", "acc_mo", "loss_dt", "trans_ts", "loss_paid", "reason"
    )
