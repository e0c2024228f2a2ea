"""Diffs and parity checks between builds of the exhibits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import publish
from ratewright.functions.expressions import aliased_columns, literal, aliased_sql
from ratewright.operators.compare import diff_cells, diff_rows
from ratewright.operators.reshape import (
    union_all,
    unpivot_categories,
    wide_column_names,
)
from ratewright.operators.sizing import override_task_sizes
from ratewright.plans.book import Book
from ratewright.plans.vehicles import PERIOD_KEYS
from ratewright.session import SHUFFLE_CLEANUP_SETTINGS, configured
from ratewright.sources.schemas import CLAIMS_TABLE, VEHICLE_TABLE
from ratewright.sources.scratch import materialize
from ratewright.study import STUDY, Study

EXHIBIT_KEYS = {"exhibit1": PERIOD_KEYS, "exhibit2": ("pol_pk", "yyyyqt")}

HALF_A_CENT = 0.005


def diff_experience(old: Book, new: Book) -> DataFrame:
    """Return the terms, quarters and coverages whose exposure, claim count or loss differ between two books."""
    measures = ("ticks_ee", "rpt_cnt", "cents_loss")
    coverages = new.study.coverages
    # Drop unchanged rows in wide format, so only changed rows are unpivoted by coverage.
    wide_diff = diff_rows(
        old.experience,
        new.experience,
        ["pol_pk", "yyyyqt"],
        wide_column_names(measures, coverages),
    )
    aliases = {
        f"{measure}_{side}": f"{side}_{measure}"
        for measure in measures
        for side in ("old", "new")
    }
    is_unchanged = " AND ".join(
        f"old_{measure} <=> new_{measure}" for measure in measures
    )
    long_diff = unpivot_categories(wide_diff, list(aliases.values()), coverages).filter(
        f"NOT ({is_unchanged})"
    )
    return publish(
        long_diff.selectExpr(
            "pol_pk", "yyyyqt", "cvg", "change_type", *aliased_sql(aliases)
        )
    )


def exhibit_version_diff(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    earlier: date = date(2025, 5, 1),
) -> DataFrame:
    """Diff the current build against one as of `earlier`, which uses only rows recorded before that date."""
    new = Book(spark, folder, study.without_onlevel())
    old = new.variant(
        replace(new.study, valuation_date=earlier),
        **{
            table: new.recorded_before(table, earlier)
            for table in (VEHICLE_TABLE, CLAIMS_TABLE)
        },
    )
    return diff_experience(old, new)


def parity_differences(
    book: Book, name: str, legacy: DataFrame, tolerance: float = HALF_A_CENT
) -> DataFrame:
    """Return cell-level differences between an exhibit and the legacy system's version of it.

    Legacy values are the old side of the diff, and legacy column names are case-insensitive. Monetary amounts may
    differ by `tolerance`, exposure only by half a unit in its last decimal place. Duplicate keys are also reported.
    """
    current_df = getattr(book, name)
    legacy_df = legacy.toDF(*(column.lower() for column in legacy.columns))
    if missing := [
        column for column in current_df.columns if column not in legacy_df.columns
    ]:
        raise ValueError(f"the legacy {name} lacks the columns {missing}")
    column_tolerances = {
        column.name: (
            0.5 * 10**-column.dataType.scale
            if column.name.startswith("ee_")
            else tolerance
        )
        for column in current_df.schema
    }
    with override_task_sizes(book.spark, book.working_rows), configured(
        book.spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        current_df = materialize(current_df, name)
    return diff_cells(legacy_df, current_df, EXHIBIT_KEYS[name], column_tolerances)


def parity_summary(
    book: Book, legacy: Mapping[str, DataFrame], tolerance: float = HALF_A_CENT
) -> DataFrame:
    """Count `parity_differences` per exhibit and column, with an example key. An empty result means parity."""

    def summarize(name: str, legacy_df: DataFrame) -> DataFrame:
        cell_diffs = parity_differences(book, name, legacy_df, tolerance)
        agg_exprs = aliased_columns(
            differences="count(*)",
            largest_difference="max(abs(difference))",
            net_difference="sum(difference)",
            example_pol_pk="min(pol_pk)",
        )
        return cell_diffs.groupBy(
            *aliased_columns(table_name=literal(name)), "change_type", "column_name"
        ).agg(*agg_exprs)

    return union_all(summarize(name, legacy_df) for name, legacy_df in legacy.items())
