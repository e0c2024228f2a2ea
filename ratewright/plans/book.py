"""The model dependency graph."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import from_units, publish
from ratewright.functions.dates import accident_quarter, year_of_quarter
from ratewright.functions.expressions import aliased_sql
from ratewright.operators.joins import KeyFilter, join_aggregate, repeat_rows
from ratewright.operators.sizing import override_task_sizes
from ratewright.parallel import run_concurrently
from ratewright.plans import attributes, claims, exhibits, premium, quarterly, vehicles
from ratewright.plans.enrichment import (
    EXTERNAL_ATTRIBUTES,
    Lookup,
    with_external_attributes,
)
from ratewright.sources.schemas import (
    CLAIMS_TABLE,
    COVERAGE_TABLE,
    SALES_TABLE,
    VEHICLE_TABLE,
    source_schemas,
    vehicle_detail_tables,
    was_recorded_before,
)
from ratewright.sources.scratch import materialize
from ratewright.sources.tables import read_validated_table
from ratewright.study import STUDY, Study

VEHICLE_KEYS = ("veh_unit_pk", "pol_pk", "pol_num")
FEATURE_COLUMNS = (
    *claims.FEATURE_KEYS,
    "feature_cnt",
    "close_cnt",
    "inc_loss",
    "paid_loss",
    "rpt_cnt",
    "cwop_cnt",
)

# Memory per vehicle in narrow-row equivalents. Each vehicle expands to a few wide rows, one per quarter.
ROWS_PER_VEHICLE = 8


class Book:
    """A book of business for one study, exposing its source tables and models as lazy DataFrames.

    Nothing is computed until a model is used. Assigning a DataFrame to a model overrides it for
    downstream models, which lets a job resume from a materialized table.

    Args:
        folder: location of the source tables.
        tables: DataFrames that override source tables, keyed by logical name.
        lookups: external lookup tables for attributes that are otherwise null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        study: Study = STUDY,
        tables: Mapping[str, DataFrame] | None = None,
        lookups: Sequence[Lookup] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.study = study
        self.lookups = lookups
        self._tables = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        """Return a source table. Raise `SchemaError` if its files lack a column, which Spark would read as nulls."""
        if name not in self._tables:
            self._tables[name] = read_validated_table(
                self.spark, self.folder, name, source_schemas(self.study)[name]
            )
        return self._tables[name]

    def recorded_before(self, name: str, cutoff_date: date) -> DataFrame:
        """Return a point-in-time view of the vehicle or claims table, with the rows recorded before `cutoff_date`."""
        return self.table(name).filter(was_recorded_before(name, cutoff_date))

    def details_of(self, vehicle_filter: KeyFilter) -> dict[str, DataFrame]:
        """Return the coverage, sales and on-level tables, filtered to the selected vehicles."""
        return {
            name: vehicle_filter.apply(self.table(name))
            for name in vehicle_detail_tables(self.study)
        }

    def variant(self, study: Study | None = None, **tables: DataFrame) -> Book:
        """Return a copy of this book with an optional different study or table overrides."""
        return Book(
            self.spark,
            self.folder,
            study or self.study,
            {**self._tables, **tables},
            self.lookups,
        )

    @cached_property
    def working_rows(self) -> int:
        """The estimated narrow row count used to size tasks for this book's models."""
        return ROWS_PER_VEHICLE * self.table(VEHICLE_TABLE).count()

    @cached_property
    def scoped(self) -> DataFrame:
        return self.table(VEHICLE_TABLE).filter(vehicles.in_scope(self.study))

    @cached_property
    def earning(self) -> DataFrame:
        return vehicles.get_earning_vehicles(self.table(VEHICLE_TABLE), self.study)

    @cached_property
    def classified(self) -> DataFrame:
        """Earning vehicles with the rating classes that need no other source table."""
        return with_external_attributes(
            attributes.with_vehicle_classes(self.earning), self.lookups
        )

    @cached_property
    def periods(self) -> DataFrame:
        return vehicles.get_cover_periods(self.earning)

    @cached_property
    def full_term(self) -> DataFrame:
        return premium.sum_full_term_premium(self.table(COVERAGE_TABLE), self.study)

    @cached_property
    def onlevel_rows(self) -> DataFrame:
        onlevel_tables = self.study.onlevel_tables
        dfs_by_name = run_concurrently(
            self.spark,
            **{table.name: partial(self.table, table.name) for table in onlevel_tables},
        )
        return premium.union_onlevel_tables(
            {table: dfs_by_name[table.name] for table in onlevel_tables}
        )

    @cached_property
    def onlevel(self) -> DataFrame:
        return premium.sum_onlevel_premium(self.onlevel_rows, self.study)

    @cached_property
    def limits(self) -> DataFrame:
        return attributes.get_max_bi_limit(
            self.table(COVERAGE_TABLE).filter("cvg_cd = 'BI'")
        )

    @cached_property
    def sales(self) -> DataFrame:
        return attributes.count_sales_rows(self.table(SALES_TABLE))

    def with_premium(self, df: DataFrame) -> DataFrame:
        """Add full-term, annual and, if the study has it, on-level premium to vehicle rows."""
        priced = premium.with_annual_premium(df, self.full_term, self.study)
        return (
            join_aggregate(priced, self.onlevel, "veh_unit_pk")
            if self.study.onlevel_tables
            else priced
        )

    @cached_property
    def priced(self) -> DataFrame:
        return self.with_premium(self.earning)

    @cached_property
    def weighted(self) -> DataFrame:
        """Priced vehicles, weighted by the number of times that the exhibits count them."""
        return premium.with_additive_measures(
            attributes.with_sales_attributes(self.priced, self.sales), self.study
        )

    @cached_property
    def period_totals(self) -> DataFrame:
        """One row per cover period with everything that either exhibit needs from the policy tables."""
        # Pack the pass-through columns into a struct so that the four joins copy them as a single field.
        passthrough_struct = f"struct({', '.join(exhibits.CARRIED_COLUMNS)}) AS carried"
        df = self.with_premium(
            self.classified.selectExpr(
                "veh_unit_pk", "pol_term", "agcy_name", passthrough_struct
            )
        )
        df = attributes.with_sales_attributes(
            attributes.with_bi_limit(df, self.limits), self.sales
        ).selectExpr("*", "carried.*")
        return exhibits.aggregate_by_period(
            premium.with_additive_measures(df, self.study),
            self.study,
            **exhibits.PERIOD_ATTRIBUTES,
        )

    def folded(self) -> Book:
        """Return a book with `period_totals` eagerly materialized, so term-level models share one read of the policy tables."""
        book = self.variant()
        with override_task_sizes(self.spark, self.working_rows):
            book.period_totals = book.weighted = book.term_rows = materialize(
                self.period_totals, "periods"
            )
        book.periods, book.working_rows = (
            book.period_totals.select(*self.periods.columns),
            self.working_rows,
        )
        return book

    @cached_property
    def policy_premium(self) -> DataFrame:
        priced_with_limits = attributes.with_bi_limit(self.priced, self.limits)
        date_columns = (
            "orgl_pol_eff_dt",
            "cur_term_eff_dt",
            "pol_state_eff_dt",
            "row_xptn_dt",
        )
        amount_columns = [
            column
            for prefix in ("cents_ft_prmm_", "cents_olep_", "anul_prmm_")
            for column in priced_with_limits.columns
            if column.startswith(prefix)
        ]
        exposure_expr = f"{from_units(exhibits.PERIOD_EXPOSURE, 5)} AS ee"
        return publish(
            priced_with_limits.selectExpr(
                *VEHICLE_KEYS,
                *date_columns,
                "pol_term",
                "end_dt",
                "bi",
                *amount_columns,
                exposure_expr,
            )
        )

    @cached_property
    def policy_attributes(self) -> DataFrame:
        sales_by_source = attributes.count_sales_rows(
            self.table(SALES_TABLE), "final_bus_src"
        )
        class_columns = (
            "final_bus_src",
            "agency",
            "ho_companion",
            "homeowner",
            "singlemulticar",
            "uim_stack",
        )
        df = attributes.with_sales_attributes(self.classified, sales_by_source).select(
            *VEHICLE_KEYS, *class_columns, "copies"
        )
        return repeat_rows(df, "copies", ["veh_unit_pk", "final_bus_src"])

    @cached_property
    def term_rows(self) -> DataFrame:
        """The rows that `terms` aggregates: vehicles, or cover periods in a book returned by `folded`."""
        return self.classified

    def terms(self, *attribute_names: str) -> DataFrame:
        """Return one row per `pol_pk` with the named attributes, joining only the tables that they need."""
        df = self.term_rows
        if (
            attributes.LIMIT_DEPENDENT_ATTRIBUTES.intersection(attribute_names)
            and "bi" not in df.columns
        ):
            df = attributes.with_bi_limit(df, self.limits)
        if (
            attributes.SALES_DEPENDENT_ATTRIBUTES.intersection(attribute_names)
            and "copies" not in df.columns
        ):
            df = attributes.with_sales_attributes(df, self.sales)
        return attributes.aggregate_attributes(df, ["pol_pk"], attribute_names)

    def external_attributes(self) -> DataFrame:
        """Return one row per term with every attribute that the lookups can supply."""
        return self.terms("pol_num", "ppa_cnt", "terr", *EXTERNAL_ATTRIBUTES)

    @cached_property
    def records(self) -> DataFrame:
        return claims.filter_reserve_records(self.table(CLAIMS_TABLE), self.study)

    @cached_property
    def features(self) -> DataFrame:
        return claims.aggregate_features(self.records).select(*FEATURE_COLUMNS)

    @cached_property
    def claim_attach(self) -> DataFrame:
        joined = claims.join_claims_to_periods(
            self.features,
            self.periods,
            self.study,
            spread=claims.FEATURE_KEYS,
            census=self.records,
        )
        return joined.selectExpr(
            *FEATURE_COLUMNS, "pol_pk", *aliased_sql(yyyyqt=accident_quarter("acc_mo"))
        )

    @cached_property
    def term_claims(self) -> DataFrame:
        return claims.roll_up_to_terms(
            claims.compute_feature_measures(self.features), self.periods, self.study
        )

    @cached_property
    def quarter_slices(self) -> DataFrame:
        periods = self.earning.select(
            *VEHICLE_KEYS, "agcy_name", "pol_state_eff_dt", "end_dt", "year_days"
        )
        repeated_periods = repeat_rows(
            attributes.with_sales_attributes(periods, self.sales),
            "copies",
            ["veh_unit_pk"],
        )
        boundary_columns = (
            "yyyy",
            "yyyyqt",
            "fstday",
            "lstday",
            "stt_dt",
            "slice_end_dt",
        )
        slices = quarterly.slice_by_quarter(repeated_periods, self.study)
        return slices.selectExpr(
            *VEHICLE_KEYS,
            *boundary_columns,
            *aliased_sql(ee=from_units("ticks_ee", 4, precision=7)),
        )

    @cached_property
    def accqtr_premium(self) -> DataFrame:
        earned = quarterly.compute_earned_by_quarter(
            self.weighted, ["pol_num", "pol_pk"], self.study, self.working_rows
        )
        earned_with_year = earned.selectExpr(
            "*", *aliased_sql(yyyy=year_of_quarter("yyyyqt"))
        )
        keys = ("pol_num", "pol_pk", "yyyy", "yyyyqt")
        return quarterly.unpivot_by_coverage(
            earned_with_year, keys, quarterly.premium_measures(self.study), self.study
        )

    @cached_property
    def _quarterly_sides(self) -> tuple[DataFrame, DataFrame]:
        earned = quarterly.compute_earned_by_quarter(
            self.weighted, ["pol_pk"], self.study, self.working_rows
        )
        return earned, quarterly.pivot_claims_by_quarter(
            self.term_claims, self.study, self.working_rows
        )

    @cached_property
    def experience(self) -> DataFrame:
        """The wide intermediate table of premium and claims per term and quarter, in integer units."""
        return quarterly.with_claims(*self._quarterly_sides, self.study)

    @cached_property
    def exhibit2_figures(self) -> DataFrame:
        """Experience in decimals. Converting each join side separately keeps generated methods within the JIT size limit."""
        return quarterly.with_claims(*map(publish, self._quarterly_sides), self.study)

    def experience_with(self, *attribute_names: str) -> DataFrame:
        """Return experience with `accident_year` and the named attributes as they appear in Exhibit 2."""
        enriched = join_aggregate(
            self.experience, self.terms(*attribute_names), "pol_pk"
        )
        return enriched.selectExpr(
            "*", *aliased_sql(accident_year=year_of_quarter("yyyyqt"))
        )

    @cached_property
    def quarter_totals(self) -> DataFrame:
        """Experience summed over all terms, per quarter and coverage."""
        claims_with_premium = quarterly.filter_claims_with_premium(
            self.term_claims, self.earning, self.study
        )
        return quarterly.quarter_totals(self.weighted, claims_with_premium, self.study)

    @cached_property
    def accqtr_combined(self) -> DataFrame:
        measures = (
            *quarterly.premium_measures(self.study),
            "rpt_cnt",
            "rptxcwop",
            "cents_loss",
        )
        return quarterly.unpivot_by_coverage(
            self.experience, ["pol_pk", "yyyyqt"], measures, self.study
        )

    @cached_property
    def exhibit1(self) -> DataFrame:
        return exhibits.build_term_exhibit(
            self.period_totals,
            self.terms(*attributes.TERM_LEVEL_AGGREGATES),
            self.term_rows,
            self.study,
        )

    @cached_property
    def exhibit2(self) -> DataFrame:
        dimensions = [
            name
            for name in (*vehicles.PERIOD_KEYS, *attributes.ATTRIBUTES)
            if name != "pol_pk"
        ]
        # Most attributes need no join. Aggregating them directly from the scan, where a term's
        # vehicles are still co-located, keeps them out of the shuffle by vehicle.
        joined_attributes = sorted(
            attributes.LIMIT_DEPENDENT_ATTRIBUTES
            | attributes.SALES_DEPENDENT_ATTRIBUTES
        )
        base_terms = self.terms(
            *(name for name in dimensions if name not in joined_attributes)
        )
        terms = join_aggregate(
            base_terms, self.terms(*joined_attributes), "pol_pk"
        ).selectExpr("pol_pk", *dimensions)
        return join_aggregate(self.exhibit2_figures, terms, "pol_pk")
