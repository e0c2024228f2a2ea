"""The document schema shared by the operators: `doc_id`, `text`, and any pass-through columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` (null becomes empty), `doc_key`, and the original row as the struct `row`.

    Nesting the input columns avoids name collisions with intermediate columns, and `select("row.*")`
    restores the input. `doc_key` is a join key that also distinguishes rows with null or duplicate
    ids, unless their texts are equal too.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_key = F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    return docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        doc_key.alias("doc_key"),
        F.struct("*").alias("row"),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
