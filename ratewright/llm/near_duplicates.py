"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

Each shingle flips the sketch bit indexed by its hash. Shingles shared by two documents cancel out,
so the Hamming distance between two sketches is a lower bound on their symmetric difference d.

When split into segments, two sketches therefore differ in at most d segments, and any d + 1 segments
of one include a match with the other (the pigeonhole principle). Documents in the same size band
are segmented identically, and each uses its d + 1 rarest segments as join keys, so boilerplate does not
generate candidate pairs. Candidates are filtered by the Hamming bound, then verified on their shingle sets.

The sketch has 2 ** 64 bits and is never materialized. A segment's key is the XOR of its set bit
positions, and distances are computed on the sketch folded down to a few bits per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.batches import (
    to_list_array,
    counts_to_offsets,
    mix64,
    split_batches,
    split_words,
    hash_words,
)
from ratewright.llm.components import (
    LinkPredicate,
    cluster_buckets,
    filter_shared_buckets,
    aggregate_for_skew_join,
)
from ratewright.llm.documents import prepare_texts
from ratewright.llm.workspace import Store, workspace
from ratewright.sources.scratch import materialize

# Ratio of a band's segment count to the most segments a match can differ in. The surplus lets frequent ones be skipped.
SEGMENT_SURPLUS = 1.4
FOLDED_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `shingle_words`-word shingles have at least `min_percent` Jaccard similarity."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.min_percent <= 100:
            raise ValueError(
                "shingles need a word or more, and min_percent must be from 50 to 100"
            )

    def max_difference(self, size: int) -> int:
        """Return the largest symmetric difference between a set of this size and any set it matches."""
        return size * (100 - self.min_percent) // self.min_percent

    def bands(self, size: int) -> range:
        """Return the size bands of a set and of any smaller set it can match. Band b holds sizes of bit length b."""
        min_match_size = -(-size * self.min_percent // 100)
        return range(min_match_size.bit_length(), size.bit_length() + 1)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` per input row.

    `component_id` is the smallest id in the row's connected component, and is null only if the component
    has no non-null id. Each row is grouped by its own text, regardless of its id.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer words than a
    shingle counts as one shingle. A null text or one without words has no shingles and matches nothing.
    """
    return _assign_groups(prepare_texts(docs), similarity).select(
        "doc_key.doc_id", "n_shingles", "component_id", "component_size"
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each near-duplicate group, with all input columns."""
    texts = prepare_texts(docs)
    canonical_keys = (
        _assign_groups(texts, similarity).filter("is_first").select("doc_key")
    )
    return (
        texts.select("doc_key", "row")
        .dropDuplicates(["doc_key"])
        .join(canonical_keys, "doc_key", "semi")
        .select("row.*")
    )


def _assign_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    with workspace(texts.sparkSession, "near-duplicates") as store:
        clusters = _cluster_distinct_texts(
            texts.groupBy("digest").agg(F.first("text").alias("text")),
            similarity,
            store,
        )
        # A document without shingles forms its own group, even if others have identical text.
        group_key = F.struct(
            "root", F.when(F.col("n_shingles") == 0, F.col("doc_key")).alias("alone")
        ).alias("group")
        group_members = store(
            texts.join(clusters, "digest").select("doc_key", "n_shingles", group_key)
        )
        sort_key = F.struct(F.isnull("doc_key.doc_id").alias("has_no_id"), "doc_key")
        group_stats = aggregate_for_skew_join(
            group_members,
            "group",
            F.min(sort_key)["doc_key"].alias("first"),
            F.count("*").alias("component_size"),
        )
        groups = group_members.join(group_stats, "group").selectExpr(
            "doc_key",
            "n_shingles",
            "first.doc_id AS component_id",
            "component_size",
            "doc_key = first AS is_first",
        )
        return materialize(groups, "duplicate-groups")


def _cluster_distinct_texts(
    distinct_texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return `digest`, `n_shingles` and the connected component's `root` for each distinct text."""
    schema = "digest binary, n_shingles long, own_band boolean, spare long, segments array<long>"
    sketches = distinct_texts.withColumn("node", F.monotonically_increasing_id())
    # Materialize the generated node ids so that a task retry cannot change them.
    sketches = store(
        sketches.mapInArrow(
            partial(_segment_batches, similarity), f"node long, {schema}"
        )
    )
    nodes = sketches.filter("own_band").select("node", "digest", "n_shingles")

    postings = sketches.select(
        "node", "own_band", "spare", F.explode("segments").alias("bucket")
    )
    frequency_window = Window.partitionBy("node", "own_band").orderBy(
        F.desc("bucket_size"), "bucket"
    )
    ranked = filter_shared_buckets(postings, store).withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    bucket_members = store(
        filter_shared_buckets(
            store(ranked.filter("rank > spare").select("node", "bucket")), store
        )
    )

    candidates = distinct_texts.join(
        nodes.join(bucket_members.select("node").distinct(), "node"), "digest"
    )
    items = candidates.select("node", "text").mapInArrow(
        partial(_item_batches, similarity),
        "node long, size long, sketch array<long>, content array<long>",
    )
    items = store(
        items.select("node", F.struct("size", "sketch").alias("summary"), "content")
    )
    predicate = LinkPredicate(
        partial(_within_hamming_bound, similarity),
        lambda content: content,
        similarity.min_percent,
    )
    roots = cluster_buckets(bucket_members, items, predicate, store)
    return nodes.join(roots, "node", "left").selectExpr(
        "digest", "n_shingles", "coalesce(root, node) AS root"
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    text_indices = words.owners
    remaining_words = words.bounds[1:][text_indices] - np.arange(len(word_hashes))
    shingles = word_hashes.copy()
    for shift in range(1, shingle_words):
        extended = mix64(shingles[:-shift]) + word_hashes[shift:]
        np.copyto(shingles[:-shift], extended, where=remaining_words[:-shift] > shift)
    shingles = mix64(shingles)
    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    return [
        _sorted_distinct(shingles[start : start + count])
        for start, count in zip(words.bounds, shingle_counts)
    ]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_run_start_mask(sorted_values)]


def sketch_segments(
    shingles: np.ndarray, band: int, similarity: SimilarityConfig
) -> tuple[np.ndarray, int]:
    """Return the join keys of the sketch's non-empty segments in a band, and how many can safely be skipped.

    Empty segments are excluded because they would match across unrelated documents. Two similar sets that
    agree only on empty segments both have few non-empty ones, so both get the band number as a fallback key.
    """
    if not len(shingles):
        return shingles, 0
    n_segments = int(SEGMENT_SURPLUS * similarity.max_difference(2**band)) + 8
    segment_ids = (shingles >> 32) * np.uint64(n_segments) >> 32
    keys = np.bitwise_xor.reduceat(
        shingles, np.flatnonzero(_run_start_mask(segment_ids))
    ) + np.uint64(band)
    n_skippable = (
        len(keys) - similarity.max_difference(min(len(shingles), 2**band - 1)) - 1
    )
    return (
        (keys, n_skippable)
        if n_skippable >= 0
        else (np.append(keys, np.uint64(band)), 0)
    )


def folded_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return the parity sketch folded to a power-of-two number of 64-bit words. XORing its halves folds it again."""
    n_bits = max(256, 1 << (FOLDED_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


def _to_int64_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays).view(np.int64),
        counts_to_offsets([len(array) for array in arrays]),
    )


def _segment_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        entries = [
            (
                row,
                len(shingles),
                band == len(shingles).bit_length(),
                *sketch_segments(shingles, band, similarity),
            )
            for row, shingles in enumerate(
                shingle_sets(batch["text"], similarity.shingle_words)
            )
            for band in similarity.bands(len(shingles))
        ]
        rows, sizes, is_own_band, segments, n_skippable = map(list, zip(*entries))
        columns = {
            "n_shingles": sizes,
            "own_band": is_own_band,
            "spare": n_skippable,
            "segments": _to_int64_list_array(segments),
        }
        yield pa.record_batch(
            {
                "node": batch["node"].take(rows),
                "digest": batch["digest"].take(rows),
                **columns,
            }
        )


def _item_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = [len(shingles) for shingles in doc_shingles]
        sketches = _to_int64_list_array(list(map(folded_sketch, doc_shingles)))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": sizes,
                "sketch": sketches,
                "content": _to_int64_list_array(doc_shingles),
            }
        )


def _within_hamming_bound(
    similarity: SimilarityConfig, one: Column, other: Column
) -> Column:
    """Check whether the set sizes and Hamming distance allow a match.

    Sketches of sets with compatible sizes differ in width by at most one fold.
    """
    width = F.least(F.size(one.sketch), F.size(other.sketch))

    def get_folded_word(sketch: Column, index: Column) -> Column:
        return F.get(sketch, index).bitwiseXOR(
            F.coalesce(F.get(sketch, index + width), F.lit(0))
        )

    def add_word_distance(acc: Column, index: Column) -> Column:
        return acc + F.bit_count(
            get_folded_word(one.sketch, index).bitwiseXOR(
                get_folded_word(other.sketch, index)
            )
        )

    distance = F.aggregate(
        F.sequence(F.lit(0), width - 1), F.lit(0).cast("long"), add_word_distance
    )
    min_percent = similarity.min_percent
    sizes_compatible = 100 * F.least(one.size, other.size) >= min_percent * F.greatest(
        one.size, other.size
    )
    return sizes_compatible & (
        distance * (100 + min_percent) <= (one.size + other.size) * (100 - min_percent)
    )
