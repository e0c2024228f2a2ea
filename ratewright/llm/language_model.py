"""Score documents with a byte-level prediction by partial matching (PPM) model trained on the corpus.

The model is a trie of byte contexts, stored as one table per depth. Each byte is predicted from the
longest context it followed in training. Backing off from a longer context applies an escape
probability (method C) and excludes that context's bytes from the shorter ones. A word unigram
model with add-one smoothing provides a baseline score.

With fixed counts, a byte's probability depends only on its n-gram (the byte and its full context),
so it is computed once per distinct n-gram and a document's score is a sum of lookups.
The most frequent entries are broadcast, which also removes hot keys from the join on the remaining entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.batches import (
    to_list_array,
    counts_to_offsets,
    group_sums,
    split_batches,
    split_words,
    text_bytes,
    hash_words,
)
from ratewright.llm.documents import prepare_texts
from ratewright.llm.workspace import Store, workspace
from ratewright.sources.scratch import materialize

# This byte never occurs in UTF-8. It marks the end of a text and pads the context of its first bytes.
BOUNDARY = 0xFF
ALPHABET_SIZE = 256

# Words and n-grams share one table. Word keys are negative hashes; n-gram keys are their bytes packed little-endian.
END_TOKEN = -1
SIGN_BIT = np.uint64(1 << 63)

COUNTS_PER_FLUSH = 2_000_000


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 4,
    broadcast_entries: int = 1_000_000,
) -> DataFrame:
    """Train on rows not matching `held_out`, a predicate over `doc_id` and `text`, then score all rows.

    Returns one row per input row with `doc_id`, `held_out`, `n_tokens` (words plus one end token), `n_known`
    (tokens seen in training), `train_tokens`, and the log10 probabilities `base_score` (unigram) and `score`
    (PPM over the text's bytes and end marker). ASCII letters are lowercased and null text is treated as empty.
    Duplicate rows are counted separately. With no training rows, the byte distribution is uniform.

    Args:
        order: maximum context length in bytes, from 1 to 6.
        broadcast_entries: maximum number of model entries to broadcast. Does not affect scores.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6")
    spark = docs.sparkSession
    texts_df = prepare_texts(docs).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    with workspace(spark, "language-model") as store:
        partial_counts_df = texts_df.mapInArrow(
            partial(_count_batches, order), "key long, trained long, uses long"
        )
        counts_df = store(
            partial_counts_df.groupBy("key").agg(
                *(F.sum(name).alias(name) for name in ("trained", "uses"))
            )
        )

        words_df = counts_df.where("key < 0")
        train_tokens, vocab_size = words_df.selectExpr(
            "coalesce(sum(trained), 0)", "count_if(trained > 0)"
        ).first()
        unigrams_df = words_df.withColumn(
            "log_p",
            F.log10((F.col("trained") + 1) / float(train_tokens + vocab_size + 1)),
        )
        model_df = store(
            unigrams_df.unionByName(
                ngram_probabilities(counts_df.where("key >= 0"), order, store)
            )
        )

        is_common = F.col("uses") >= _min_uses_threshold(model_df, broadcast_entries)
        entries_df = model_df.selectExpr("key", "log_p", "trained > 0 AS known", "uses")
        common_entries = entries_df.where(is_common).drop("uses").toArrow()
        common = spark.sparkContext.broadcast(
            common_entries.to_pandas().set_index("key")
        )
        schema = (
            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
            "rare_words array<long>, rare_ngrams array<long>"
        )
        # Materialize the row IDs so both sides of the join read the same values even if a task is retried.
        partial_scores_df = texts_df.mapInArrow(
            partial(_score_batches, order, common), schema
        )
        partial_scores_df = store(
            partial_scores_df.withColumn("number", F.monotonically_increasing_id())
        )
        common.unpersist()

        rare_scores_df = (
            partial_scores_df.select(
                "number", F.explode(F.concat("rare_words", "rare_ngrams")).alias("key")
            )
            .join(entries_df.where(~is_common), "key")
            .groupBy("number")
            .agg(
                F.expr("count_if(key < 0 AND known) AS rare_known"),
                F.expr("sum(if(key < 0, log_p, 0)) AS rare_base_score"),
                F.expr("sum(if(key < 0, 0, log_p)) AS rare_score"),
            )
        )
        scores_df = partial_scores_df.join(rare_scores_df, "number", "left").selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known + coalesce(rare_known, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            "base_score + coalesce(rare_base_score, 0) AS base_score",
            "score + coalesce(rare_score, 0) AS score",
        )
        return materialize(scores_df, "language-model-scores")


def ngram_probabilities(ngrams_df: DataFrame, order: int, store: Store) -> DataFrame:
    """Add `log_p` to n-gram counts (`key`, `trained`, `uses`), traversing the trie one level at a time.

    Every byte seen in a context was also seen in its parent (the context one byte shorter), so an
    escape excludes exactly the context's own bytes from the parent. A context has at most 256 rows
    and a parent at most 256 children, so neither window partitions nor join keys are skewed.
    """
    levels = [ngrams_df]
    for _ in range(order):
        by_parent = levels[0].groupBy(F.shiftright("key", 8).alias("key"))
        levels.insert(
            0,
            store(
                by_parent.agg(
                    *(F.sum(name).alias(name) for name in ("trained", "uses"))
                )
            ),
        )

    level_df = None
    for depth, counts_df in enumerate(levels):
        context_window = Window.partitionBy(F.col("key").bitwiseAND(256**depth - 1))
        is_seen = F.col("trained") > 0
        total = F.sum("trained").over(context_window)
        n_distinct = F.count_if(is_seen).over(context_window)
        if level_df is None:
            backoff_log_p = -F.log10(F.greatest(ALPHABET_SIZE - n_distinct, F.lit(1)))
        else:
            parents_df = level_df.select(
                F.col("key").alias("parent_key"), F.struct("*").alias("parent")
            )
            counts_df = counts_df.join(
                parents_df, F.shiftright("key", 8) == F.col("parent_key")
            )
            parent = F.col("parent")
            excluded = F.sum(F.when(is_seen, parent.trained).otherwise(0)).over(
                context_window
            )
            backoff_log_p = _predict(
                parent.trained,
                parent.total - excluded,
                parent.kinds - n_distinct,
                parent.after_escape,
            )
        level_df = counts_df.select(
            "key",
            "trained",
            "uses",
            total.alias("total"),
            n_distinct.alias("kinds"),
            backoff_log_p.alias("after_escape"),
        )
    log_p = _predict(*map(F.col, ("trained", "total", "kinds", "after_escape")))
    return level_df.select("key", "trained", "uses", log_p.alias("log_p"))


def _predict(
    count: Column, total: Column, n_distinct: Column, backoff_log_p: Column
) -> Column:
    """Return the PPM method C log10 probability. The escape count is `n_distinct`; an empty context always escapes."""
    return (
        F.when(count > 0, F.log10(F.try_divide(count, total + n_distinct)))
        .when(
            n_distinct > 0,
            F.log10(F.try_divide(n_distinct, total + n_distinct)) + backoff_log_p,
        )
        .otherwise(backoff_log_p)
    )


def _min_uses_threshold(model_df: DataFrame, entry_budget: int) -> int:
    """Return the smallest power-of-two threshold on `uses` that selects at most `entry_budget` entries."""
    histogram = model_df.groupBy(F.length(F.bin("uses"))).count().collect()
    for bit_length, count in sorted(histogram, reverse=True):
        entry_budget -= count
        if entry_budget < 0:
            return 2**bit_length
    return 1


def _word_keys(lowercase_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token keys and each text's offsets into it."""
    words = split_words(lowercase_texts)
    keys = (hash_words(words) | SIGN_BIT).view(np.int64)
    return np.insert(keys, words.bounds[1:], END_TOKEN), counts_to_offsets(
        words.counts + 1
    )


def _ngram_keys(lowercase_texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-gram keys, one per byte and end marker, and each text's offsets into it."""
    data, offsets = text_bytes(lowercase_texts)
    padded = np.append(
        np.insert(data, np.repeat(offsets, order), BOUNDARY), np.zeros(8, np.uint8)
    )
    windows = np.ndarray(len(padded) - 8 - order, "<i8", padded, strides=1)
    # Only the first boundary byte after each text is predicted.
    is_predicted = np.ones(len(windows), dtype=bool)
    ends = offsets[1:] + order * np.arange(len(lowercase_texts))
    is_predicted[ends[:, None] + np.arange(1, order)] = False
    return (windows & (256 ** (order + 1) - 1))[is_predicted], counts_to_offsets(
        np.diff(offsets) + 1
    )


def _count_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partially aggregated word and n-gram counts for a partition, flushing to bound memory use."""
    buffer: list[pa.Table] = []

    def flush() -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(buffer).group_by("key", use_threads=False)
        sums = grouped.aggregate([("trained", "sum"), ("uses", "sum")])
        buffer.clear()
        return sums.rename_columns(
            {"trained_sum": "trained", "uses_sum": "uses"}
        ).to_batches(1 << 16)

    for batch in split_batches(batches):
        lowercase_texts = pc.ascii_lower(batch["text"])
        for train_weight, row_mask in (
            (0, batch["held_out"]),
            (1, pc.invert(batch["held_out"])),
        ):
            subset = lowercase_texts.filter(row_mask)
            occurrences = np.concatenate(
                [_word_keys(subset)[0], _ngram_keys(subset, order)[0]]
            )
            keys, counts = np.unique(occurrences, return_counts=True)
            buffer.append(
                pa.table(
                    {"key": keys, "trained": counts * train_weight, "uses": counts}
                )
            )
        if sum(map(len, buffer)) > COUNTS_PER_FLUSH:
            yield from flush()
    if buffer:
        yield from flush()


def _lookup_common_keys(
    common: pd.DataFrame, keys: np.ndarray, offsets: np.ndarray, columns: list[str]
) -> list:
    """Return per-text sums of `columns` over keys found in `common`, followed by per-text lists of unmatched keys."""
    lookup_indices = common.index.get_indexer(keys)
    rare_positions = np.flatnonzero(lookup_indices < 0)
    rare_offsets = np.searchsorted(rare_positions, offsets)
    lookup_indices = np.delete(lookup_indices, rare_positions)
    sums = [
        group_sums(common[name].to_numpy()[lookup_indices], offsets - rare_offsets)
        for name in columns
    ]
    return [*sums, to_list_array(keys[rare_positions], rare_offsets)]


def _score_batches(
    order: int, common: Broadcast[pd.DataFrame], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lowercase_texts = pc.ascii_lower(batch["text"])
        word_keys, word_offsets = _word_keys(lowercase_texts)
        n_known, base_score, rare_words = _lookup_common_keys(
            common.value, word_keys, word_offsets, ["known", "log_p"]
        )
        score, rare_ngrams = _lookup_common_keys(
            common.value, *_ngram_keys(lowercase_texts, order), ["log_p"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(word_offsets),
                "n_known": n_known,
                "base_score": base_score,
                "score": score,
                "rare_words": rare_words,
                "rare_ngrams": rare_ngrams,
            }
        )
