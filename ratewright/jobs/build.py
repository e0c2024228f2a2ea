"""Build and write all models from the landed tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.amounts import convert_money_to_cents, publish
from ratewright.functions.expressions import (
    aliased_columns,
    literal,
    aliased_sql,
    is_in,
)
from ratewright.jobs.exhibits import EXHIBITS, run_checks
from ratewright.operators.calendar import quarter_calendar
from ratewright.operators.reshape import union_all, unpivot_columns
from ratewright.operators.sizing import override_task_sizes
from ratewright.parallel import run_concurrently
from ratewright.plans.attributes import get_max_bi_limit
from ratewright.plans.book import Book
from ratewright.plans.enrichment import LookupFile
from ratewright.sources.schemas import COVERAGE_TABLE, source_schemas
from ratewright.sources.scratch import create_scratch_folder
from ratewright.sources.tables import write_table
from ratewright.study import STUDY, Study

CHECK_RESULTS = "exhibit_checks"

# Models that depend only on landed tables.
SOURCE_MODELS: dict[str, Callable[[Book], DataFrame]] = {
    "quarter_calendar": lambda book: quarter_calendar(
        book.spark, *book.study.calendar_span
    ),
    "full_term_premium": lambda book: publish(book.full_term),
    "bi_limit": lambda book: get_max_bi_limit(book.table(COVERAGE_TABLE)),
    "onlevel_premium": lambda book: publish(book.onlevel),
    "policy_attributes": lambda book: book.policy_attributes,
    "quarter_slices": lambda book: book.quarter_slices,
    "claim_features": lambda book: book.features,
}


def validate_landed_schemas(book: Book) -> None:
    """Raise `SchemaError` if a landed table's files have a missing column or a type mismatch."""
    run_concurrently(
        book.spark,
        **{name: partial(book.table, name) for name in source_schemas(book.study)},
    )


def build(book: Book, output: str) -> dict[str, DataFrame]:
    """Write all models, then the exhibit check results, and return DataFrames that read the written models.

    Independent models are written concurrently. Each layer reads the previous layer's output
    and starts only after all of those writes have succeeded.
    """
    validate_landed_schemas(book)
    book = book.variant()
    with override_task_sizes(book.spark, book.working_rows):
        return _write_layers(book, output)


def _write_layers(book: Book, output: str) -> dict[str, DataFrame]:
    spark = book.spark

    def make_writers(**models: DataFrame) -> dict[str, partial]:
        return {
            name: partial(write_table, df, output, name) for name, df in models.items()
        }

    model_names = [
        name
        for name in SOURCE_MODELS
        if name != "onlevel_premium" or book.study.onlevel_tables
    ]
    tables = run_concurrently(
        spark,
        **make_writers(**{name: SOURCE_MODELS[name](book) for name in model_names}),
    )

    if book.study.onlevel_tables:
        book.onlevel = convert_money_to_cents(tables["onlevel_premium"])
    book.full_term = convert_money_to_cents(tables["full_term_premium"])
    book.limits, book.features = tables["bi_limit"], tables["claim_features"]
    second_layer = make_writers(
        policy_premium=book.policy_premium,
        claim_attach=book.claim_attach,
        accqtr_claims=book.term_claims,
    )
    tables.update(run_concurrently(spark, **second_layer, folded=book.folded))

    term_book = tables.pop("folded")
    term_book.term_claims = tables["accqtr_claims"]
    third_layer = make_writers(
        **{
            name: getattr(term_book, name)
            for name in ("accqtr_premium", "accqtr_combined", *EXHIBITS)
        }
    )
    tables.update(run_concurrently(spark, **third_layer))

    write_table(
        run_checks({name: tables[name] for name in EXHIBITS}), output, CHECK_RESULTS
    )
    return tables


def describe_models(spark: SparkSession, models: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct vehicles and distinct terms per table. A count is null if its key column is absent.

    Distinct counts are exact and use 64-bit bitmaps, so adjacent keys share a row in the shuffle.
    """
    key_columns = {"vehicles": "veh_unit_pk", "terms": "pol_pk"}

    def unpivot_keys(name: str, df: DataFrame) -> DataFrame:
        available_keys = {
            metric: key for metric, key in key_columns.items() if key in df.columns
        } or {"": "bigint(NULL)"}
        unpivoted = unpivot_columns(
            df, aliased_sql(model=literal(name)), available_keys, "figure", "key"
        )
        return unpivoted.selectExpr("*", *aliased_sql(word="shiftright(key, 6)"))

    counts = (
        union_all(unpivot_keys(name, df) for name, df in models.items())
        .groupBy("model", "figure", "word")
        .agg(
            *aliased_columns(
                rows="count(*)", bits="bit_or(shiftleft(1L, int(key & 63)))"
            )
        )
        .groupBy("model", "figure")
        .agg(*aliased_columns(rows="sum(rows)", found="sum(bit_count(bits))"))
        .groupBy("model")
        .agg(
            *aliased_columns(
                {
                    name: f"max(if(figure = {literal(name)}, found, NULL))"
                    for name in key_columns
                },
                row_count="max(rows)",
            )
        )
    )
    metrics = {"row_count": "coalesce(row_count, 0)"}
    for metric, key in key_columns.items():
        has_key = is_in(
            "model", [name for name, df in models.items() if key in df.columns]
        )
        metrics[metric] = f"if({has_key}, coalesce({metric}, 0), NULL)"
    return (
        spark.createDataFrame(pa.table({"model": list(models)}))
        .join(counts, "model", "left")
        .selectExpr("model", *aliased_sql(metrics))
    )


def build_models(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    output: str | None = None,
    lookups: Sequence[LookupFile] = (),
) -> DataFrame:
    """Write every intermediate table and both exhibits, and report the size of each."""
    book = Book(
        spark, folder, study, lookups=[lookup.read(spark) for lookup in lookups]
    )
    return describe_models(
        spark, build(book, output or create_scratch_folder(spark, "models"))
    )
