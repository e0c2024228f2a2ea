"""Type 2 slowly changing dimension (SCD) of policy rating attributes, with one row per validity period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.expressions import aliased_columns, aliased_sql
from ratewright.operators.compare import diff_rows
from ratewright.operators.joins import KeyFilter
from ratewright.plans.book import Book
from ratewright.sources.schemas import VEHICLE_TABLE, was_recorded_before
from ratewright.sources.scratch import held, create_scratch_folder
from ratewright.sources.versioned import BatchId, VersionedTable
from ratewright.study import STUDY, Study

TRACKED_COLUMNS = ("undwrtg_tier", "pay_pln", "terrty_cd")


def select_first_vehicles(vehicles: DataFrame) -> DataFrame:
    """Select the vehicle with the lowest key per policy and term start date to represent the policy."""
    return (
        vehicles.filter("pol_num IS NOT NULL AND cur_term_eff_dt IS NOT NULL")
        .groupBy("pol_num", "cur_term_eff_dt")
        .agg(
            *aliased_columns(
                vehicle=f"min(struct(veh_unit_pk, {', '.join(TRACKED_COLUMNS)}))"
            )
        )
        .select("pol_num", "cur_term_eff_dt", "vehicle.*")
    )


def build_policy_versions(vehicles: DataFrame) -> DataFrame:
    """Build a version row for each change in a policy's tracked columns, at most one per policy and day."""
    attributes = f"struct({', '.join(TRACKED_COLUMNS)})"
    window = "OVER (PARTITION BY pol_num ORDER BY cur_term_eff_dt)"
    return (
        select_first_vehicles(vehicles)
        .selectExpr(
            "*", *aliased_sql(unchanged=f"{attributes} <=> lag({attributes}) {window}")
        )
        .filter("NOT unchanged")
        .selectExpr(
            "pol_num",
            *aliased_sql(
                valid_from="cur_term_eff_dt", valid_to=f"lead(cur_term_eff_dt) {window}"
            ),
            *TRACKED_COLUMNS,
        )
        .selectExpr("*", *aliased_sql(is_current="valid_to IS NULL"))
    )


class PolicyHistory:
    """The stored version history of all policies.

    A late-arriving row can split a version or merge two, which requires the underlying terms.
    These are kept in a ledger and used to rebuild the versions of each policy in a batch.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.ledger = VersionedTable(spark, f"{output}/term_ledger", ["pol_num"])
        self.table = VersionedTable(spark, f"{output}/policy_history", ["pol_num"])

    def merge(self, vehicles: DataFrame, batch_id: BatchId) -> None:
        """Merge a batch of vehicle rows into the history."""
        if self.ledger.has(batch_id):
            return
        with held(select_first_vehicles(vehicles), "arrived") as new_terms:
            existing_terms = (
                KeyFilter(new_terms, ["pol_num"]).apply(self.ledger.read())
                if self.ledger.batches()
                else new_terms
            )
            self._replace(
                select_first_vehicles(existing_terms.union(new_terms)),
                new_terms,
                batch_id,
            )

    def catch_up(self, vehicles: DataFrame) -> None:
        """Given a full vehicle snapshot, rebuild the versions of policies whose terms differ from the ledger."""
        terms = select_first_vehicles(vehicles)
        term_diff = diff_rows(
            self.ledger.read(),
            terms,
            ["pol_num", "cur_term_eff_dt"],
            ["veh_unit_pk", *TRACKED_COLUMNS],
        )
        with held(term_diff.select("pol_num"), "changed-policies") as changed_policies:
            if not changed_policies.isEmpty():
                batch_id = f"merge-{len(self.table.batches())}"
                self._replace(
                    KeyFilter(changed_policies, ["pol_num"]).apply(terms),
                    changed_policies,
                    batch_id,
                )

    def _replace(
        self, terms: DataFrame, policies: DataFrame, batch_id: BatchId
    ) -> None:
        """Overwrite the given policies, writing the ledger last so an interrupted merge is retried on the next run."""
        with held(terms, "terms") as staged_terms:
            self.table.apply(
                build_policy_versions(staged_terms), batch_id, touched=policies
            )
            self.ledger.apply(staged_terms, batch_id, touched=policies)


def policy_history_merge(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Load the history of tier, payment plan and territory as of `since`, then merge later rows.

    Later runs with the same `output` merge only the changes since the previous run.
    """
    vehicles = Book(spark, folder, study).scoped
    history = PolicyHistory(
        spark, output or create_scratch_folder(spark, "policy-history")
    )
    history.merge(vehicles.filter(was_recorded_before(VEHICLE_TABLE, since)), "initial")
    history.catch_up(vehicles)
    return history.table.read()
