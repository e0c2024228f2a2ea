"""Ledger helpers for incrementally updating results that depend on a key's full history."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    aliased_sql,
)
from ratewright.operators.joins import KeyFilter
from ratewright.sources.versioned import BatchId, VersionedTable


def compute_correcting_entries(
    ledger: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the entries needed to reconcile the ledger's per-key sums with those of `expected`."""
    amount_types = {
        column: data_type for column, data_type in expected.dtypes if column not in keys
    }
    reversals = ledger.selectExpr(
        *keys, *aliased_sql(apply_template("-{}", amount_types))
    )
    sums = aliased_columns(
        {
            column: f"CAST(sum({column}) AS {data_type})"
            for column, data_type in amount_types.items()
        }
    )
    has_difference = " OR ".join(f"{column} != 0" for column in amount_types)
    return (
        expected.unionByName(reversals).groupBy(*keys).agg(*sums).filter(has_difference)
    )


def append_and_recompute(
    ledger: VersionedTable,
    results: VersionedTable,
    entries: DataFrame,
    batch_id: BatchId,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Append entries to a ledger and recompute results for the affected keys from their full history.

    If `transform` returns no rows for a key, its stored results are deleted. Both steps are idempotent
    per batch, so retrying after a failure between them completes the merge.
    """
    if results.has(batch_id):
        return
    ledger.apply(entries, batch_id)
    if ledger.batches() == [str(batch_id)]:
        results.apply(transform(ledger.read()), batch_id)
        return
    new_entries = ledger.read_batches([batch_id])
    affected_entries = KeyFilter(new_entries, results.keys, null_safe=True).apply(
        ledger.read()
    )
    results.apply(transform(affected_entries), batch_id, touched=new_entries)
