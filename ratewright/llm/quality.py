"""Document quality classifier using boosted trees over character, word and line features."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.batches import (
    NOT_SPACE,
    ByteRuns,
    make_byte_mask,
    find_runs,
    group_sums,
    split_batches,
    text_bytes,
    iter_text_slices,
)
from ratewright.llm.boosting import BoostingParams, Forest, fit_forest
from ratewright.llm.documents import prepare_texts

ACCEPTANCE_THRESHOLD = 0.7

# The fraction of a text's bytes in each class is used as a feature.
BYTE_CLASSES = {
    "lower_case": make_byte_mask(string.ascii_lowercase.encode(), range(0x80, 0x100)),
    "upper_case": make_byte_mask(string.ascii_uppercase.encode()),
    "digits": make_byte_mask(string.digits.encode()),
    "stops_and_commas": make_byte_mask(b".,"),
    "exclamations": make_byte_mask(b"!?"),
    "symbols": make_byte_mask(b"#$%&*+<=>@\\^_`{|}~"),
}
SENTENCE_ENDS = make_byte_mask(b".!?\"'")
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-agnostic features per text, without word lists. Ratios with a zero denominator are 0."""
    data, offsets = text_bytes(texts)
    words = find_runs(data, offsets, NOT_SPACE.take(data))
    lines = find_runs(data, offsets, data != ord("\n"))
    word_lengths = words.ends - words.starts
    line_lengths = lines.ends - lines.starts

    def group_means(values: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
        return group_sums(values, group_offsets) / np.maximum(np.diff(group_offsets), 1)

    prev_codes = np.roll(words.codes, 1)
    prev_codes[words.bounds[:-1][words.counts > 0]] = -1
    bigram_codes = (
        pa.array(prev_codes.astype(np.int64) << 32 | words.codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return {
        "bytes": np.diff(offsets),
        "words": words.counts,
        **{
            name: group_means(byte_mask.take(data), offsets)
            for name, byte_mask in BYTE_CLASSES.items()
        },
        "word_length": group_means(word_lengths, words.bounds),
        "short_words": group_means(
            (word_lengths > 1) & (word_lengths <= SHORT_WORD_BYTES), words.bounds
        ),
        "long_words": group_means(word_lengths >= LONG_WORD_BYTES, words.bounds),
        "capitalised_words": group_means(
            BYTE_CLASSES["upper_case"][data[words.starts]], words.bounds
        ),
        "words_ending_in_a_letter": group_means(
            BYTE_CLASSES["lower_case"][data[words.ends - 1]], words.bounds
        ),
        "stuttered_words": group_means(words.codes == prev_codes, words.bounds),
        "repeated_words": _duplicate_fraction(words, words.codes),
        "repeated_word_pairs": _duplicate_fraction(words, bigram_codes),
        "line_length": group_means(line_lengths, lines.bounds),
        "finished_lines": group_means(
            SENTENCE_ENDS[data[lines.ends - 1]], lines.bounds
        ),
        "repeated_lines": _duplicate_fraction(lines, lines.codes),
    }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on `labels` (`doc_id`, `quality` 0 or 1), ignoring other values, null ids and unknown ids.

    At most `max_examples` labels are sampled by id hash, which limits how much data is broadcast
    and collected. With no usable labels, every text scores 0.75, so an untrained model rejects nothing.
    """
    sort_keys = F.xxhash64("doc_id"), "doc_id", "quality"
    valid_labels = labels.select(F.col("doc_id").cast("long"), "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = valid_labels.distinct().orderBy(*sort_keys).limit(max_examples)
    labelled_docs = prepare_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples_df = labelled_docs.selectExpr(
        "doc_id", "double(quality) AS quality", "text"
    )
    features_df = examples_df.mapInArrow(
        _example_batches, "doc_id long, quality double, statistics array<double>"
    )
    sample = features_df.orderBy(*sort_keys, "statistics").limit(max_examples).toArrow()
    feature_matrix = np.array(sample["statistics"].to_numpy().tolist())
    return fit_forest(feature_matrix, sample["quality"].to_numpy(), boosting_params)


def quality_score(text: Column, model: Forest) -> Column:
    """Return the probability (0 to 1) that a text is high quality. Null text is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.probabilities(_build_feature_matrix(texts[row_slice]))
            for row_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(F.coalesce(text, F.lit("")))


def classify_quality(
    docs: DataFrame, model: Forest, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if accepted) for every input row, regardless of its id."""
    scores_df = prepare_texts(docs).select(
        "doc_id", quality_score(F.col("text"), model).alias("score")
    )
    return scores_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_low_quality(
    docs: DataFrame, model: Forest, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Filter out documents scoring below `threshold`, preserving the input columns. Requires no shuffle."""
    return (
        prepare_texts(docs)
        .filter(quality_score(F.col("text"), model) >= threshold)
        .select("row.*")
    )


def _duplicate_fraction(runs: ByteRuns, codes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's runs whose code duplicates an earlier one in that text."""
    keys = np.sort(runs.owners << 32 | codes)
    return group_sums(np.diff(keys, prepend=-1) == 0, runs.bounds) / np.maximum(
        runs.counts, 1
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _example_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.drop_columns("text").append_column(
            "statistics", pa.array(list(_build_feature_matrix(batch["text"])))
        )
