"""Enrichment from external lookup tables, for attributes missing from the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright import codes
from ratewright.functions.expressions import aliased_columns, literal, aliased_sql
from ratewright.operators.joins import (
    fits_broadcast,
    join_aggregate,
    key_join,
    salted_join,
)

EXTERNAL_ATTRIBUTES = (
    "georegion",
    "market",
    "expcat",
    "min_exp",
    "isi",
    "ia_agent_appt_yr",
    "pay_mapping",
    "clean_lvl",
    "uim_stack",
)


@dataclass(frozen=True)
class Lookup:
    """A lookup table that maps vehicle columns to external attributes.

    Attributes:
        table: contains the `keys` and one or more columns named in `EXTERNAL_ATTRIBUTES`.
        keys: vehicle table columns used as join keys. Null keys never match.
        from_anchor: look up only the first vehicle of each policy's first term, and apply the
            result to all terms of that policy, as the experience category requires. Vehicles
            with a null policy number are treated as one policy.
    """

    table: DataFrame
    keys: Sequence[str]
    from_anchor: bool = False

    @property
    def attributes(self) -> list[str]:
        return [
            column for column in self.table.columns if column in EXTERNAL_ATTRIBUTES
        ]

    @property
    def is_by_vehicle(self) -> bool:
        return list(self.keys) == ["veh_unit_pk"] and not self.from_anchor


@dataclass(frozen=True)
class LookupFile:
    """The file configuration of one attribute's lookup. The experience category always uses the anchor term.

    Attributes:
        path: location of a Parquet table.
        key, value: the table's join key and value columns.
        matches: the vehicle column to join on, if its name differs from `key`.
    """

    attribute: str
    path: str
    key: str
    value: str
    matches: str | None = None

    def __post_init__(self) -> None:
        if self.attribute not in EXTERNAL_ATTRIBUTES:
            raise ValueError(f"{self.attribute} is none of {EXTERNAL_ATTRIBUTES}")

    def read(self, spark: SparkSession) -> Lookup:
        join_key = self.matches or self.key
        table = (
            spark.read.parquet(self.path)
            .select(self.key, self.value)
            .toDF(join_key, self.attribute)
        )
        return Lookup(table, [join_key], from_anchor=self.attribute == "expcat")


def with_external_attributes(
    vehicles: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    """Add every external attribute as a string column, null where no lookup supplies it.

    Lookups are deduplicated to the maximum value per key, so the joins never duplicate vehicle rows.
    """
    supplied_attributes = [
        attribute for lookup in lookups for attribute in lookup.attributes
    ]
    if len(supplied_attributes) != len(set(supplied_attributes)) or not all(
        lookup.attributes for lookup in lookups
    ):
        raise ValueError(
            f"each lookup must supply its own attributes out of {EXTERNAL_ATTRIBUTES}"
        )

    enriched = vehicles
    # Join vehicle-keyed lookups last, so that the premium table joins can reuse their partitioning.
    for lookup in sorted(lookups, key=lambda lookup: lookup.is_by_vehicle):
        if lookup.from_anchor:
            anchor_vehicles = _get_anchor_vehicles(vehicles, lookup.keys)
            policy_attributes = _join_lookup(
                anchor_vehicles, lookup, anchor_vehicles
            ).select("pol_num", *lookup.attributes)
            enriched = salted_join(
                enriched,
                policy_attributes,
                ["pol_num"],
                "left",
                spread=["veh_unit_pk"],
                census=vehicles,
                null_safe=True,
            )
        else:
            enriched = _join_lookup(enriched, lookup, vehicles)

    null_exprs = {
        attribute: "CAST(NULL AS STRING)"
        for attribute in EXTERNAL_ATTRIBUTES
        if attribute not in supplied_attributes
    }
    uim_stack_expr = f"coalesce(nullif(uim_stack, ''), {literal(codes.NO_STACKING)})"
    return enriched.selectExpr(
        *vehicles.columns, *supplied_attributes, *aliased_sql(null_exprs)
    ).withColumn("uim_stack", F.expr(uim_stack_expr))


def _get_anchor_vehicles(vehicles: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = dict.fromkeys(
        [
            "pol_pk",
            "veh_unit_pk",
            *(column for column in columns if column != "pol_num"),
        ]
    )
    policies = vehicles.filter("pol_pk IS NOT NULL").groupBy("pol_num")
    return policies.agg(
        *aliased_columns(anchor=f"min(struct({', '.join(fields)}))")
    ).select("pol_num", "anchor.*")


def _join_lookup(
    df: DataFrame, lookup: Lookup, key_distribution_df: DataFrame
) -> DataFrame:
    keys = list(lookup.keys)
    deduplicated_lookup = lookup.table.groupBy(*keys).agg(
        *aliased_columns({name: f"max(string({name}))" for name in lookup.attributes})
    )
    if fits_broadcast(lookup.table):
        return key_join(df, F.broadcast(deduplicated_lookup), keys, "left")
    if lookup.is_by_vehicle:
        return join_aggregate(df, deduplicated_lookup, *keys)
    return salted_join(
        df,
        deduplicated_lookup,
        keys,
        "left",
        spread=["veh_unit_pk"],
        census=key_distribution_df,
    )
