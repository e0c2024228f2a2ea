"""Exact and near-duplicate line removal across a corpus with MinHash LSH. Uses only built-in Spark functions.

1. Count identical lines and collapse them into one row.
2. Compute a MinHash signature over each distinct line's character shingles and split it into bands.
3. Verify lines that share a band using the exact Jaccard similarity of their shingle sets.
4. Build connected components with union-find and keep the first line of each in corpus order.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.components import (
    LinkPredicate,
    cluster_buckets,
    filter_shared_buckets,
    bloom_prefilter,
    aggregate_for_skew_join,
)
from ratewright.llm.documents import prepare_texts
from ratewright.llm.workspace import Store, workspace
from ratewright.session import configured
from ratewright.sources.scratch import materialize

WHITESPACE = " \t\r\f\v"
# Two 64-bit hashes identify a line's text.
FINGERPRINT_COLUMNS = ["hash_1", "hash_2"]
# A fixed-width encoding lets shingles be sliced by byte offset without scanning the string.
ENCODING, CHARACTER_BYTES = "UTF-16LE", 2
# Wider rows are slower, since the generated code grows with shingles per row times signature length.
SIGNATURE_ROW = [f"shingle_{index}" for index in range(32)]
BITMAP_ROW_COLUMNS = SIGNATURE_ROW[:16]
LIST_ROW_SHINGLES = 16
BITMAP_COLUMNS = [f"word_{index}" for index in range(16)]
BITMAP_BITS = 64 * len(BITMAP_COLUMNS)
# Overflow checks cost more than the shingle arithmetic itself. A DataFrame keeps the ANSI mode it was defined under.
ANSI_DISABLED_SETTINGS = {"spark.sql.ansi.enabled": "false"}
STEP_SETTINGS = {
    # Most steps see only duplicate lines. Use one task per 8 MB, not per core, which allows shuffled hash joins.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # Documents are long, so read small batches that fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
# Nearly every bucket holds one line, so the two-level aggregate hash map would only add a lookup.
HIGH_CARDINALITY_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and MinHash LSH parameters for matching lines.

    A pair with similarity s becomes a candidate with probability 1 - (1 - s ** band_rows) ** bands. The
    defaults give 99.5% recall at the threshold and 99.998% at a similarity of 0.9. Characters are
    UTF-16 code units, so an emoji counts as two.
    """

    shingle_characters: int = 8
    min_percent: int = 80
    bands: int = 10
    band_rows: int = 4

    @property
    def shingle_bytes(self) -> int:
        return CHARACTER_BYTES * self.shingle_characters


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines` and `removed_lines` (0-based positions) per input row.

    Lines are split on "\\n" and trimmed before comparison. Blank lines are always kept, and a line
    shorter than a shingle matches only exact duplicates. Among duplicates, the line with the smallest
    `doc_id` (nulls first) and position is kept. A null text stays null, and a text that loses every line
    becomes empty. Rows with the same id and text are treated as one document and get the same result.
    """
    return _rewrite_documents(docs, matching).select(
        "doc_id", F.col("kept_text").alias("text"), "n_lines", "removed_lines"
    )


def remove_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, keeping all input columns and dropping documents that become blank."""
    is_emptied = (F.size("removed_lines") > 0) & ~F.col("kept_text").rlike(
        f"[^{WHITESPACE}\n]"
    )
    retained_docs = _rewrite_documents(docs, matching).filter(~is_emptied)
    return retained_docs.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")


def _rewrite_documents(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    spark = docs.sparkSession
    texts = prepare_texts(docs)
    with configured(spark, STEP_SETTINGS), workspace(
        spark, "line-dedup", dictionaries=False
    ) as store:
        removals = materialize(
            _find_lines_to_remove(texts, matching, store), "removed-lines"
        )
    text = F.col("row.text")
    removed_positions = F.col("removed_lines")

    def join_kept_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    kept_text = F.when(removed_positions.isNull(), text).otherwise(
        _evaluate_once(F.col("lines"), join_kept_lines)
    )
    return (
        texts.select("doc_key", "row")
        .join(removals.hint("shuffle_hash"), "doc_key", "left")
        .withColumn("lines", F.split(F.coalesce(text, F.lit("")), "\n"))
        .select(
            "doc_key.doc_id",
            "row",
            F.size("lines").cast("long").alias("n_lines"),
            kept_text.alias("kept_text"),
            F.coalesce(removed_positions, F.array().cast("array<int>")).alias(
                "removed_lines"
            ),
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, preventing Spark from recomputing or copying `value` for each element `func` loops over."""
    return F.transform(F.array(value), func)[0]


def _find_lines_to_remove(
    texts: DataFrame, matching: LineMatchConfig, store: Store
) -> DataFrame:
    """Return `doc_key` and `removed_lines` for documents with at least one line to remove."""
    lines = _explode_lines(texts)
    distinct_lines = lines.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.first("line").alias("line"), F.count("*").alias("copies")
    )
    # Parquet is faster with flat columns than with an array.
    band_columns = {
        f"band_{band}": F.col("bands")[band] for band in range(matching.bands)
    }
    signatures = (
        _compute_lsh_bands(distinct_lines, matching)
        .withColumns(band_columns)
        .drop("bands")
    )
    # Materialize the generated node ids so that a task retry cannot change them.
    nodes = store(signatures.withColumn("node", F.monotonically_increasing_id()))
    postings = nodes.select("node", F.explode(F.array(*band_columns)).alias("bucket"))
    with configured(texts.sparkSession, HIGH_CARDINALITY_SETTINGS):
        bucket_members = store(filter_shared_buckets(postings, store, are_rare=True))

    candidates = bucket_members.select(
        "node", F.lit(True).alias("is_candidate")
    ).distinct()
    possible_duplicates = store(
        nodes.drop(*band_columns)
        .join(candidates, "node", "left")
        .filter("is_candidate OR copies > 1")
    )
    occurrences = bloom_prefilter(
        lines, FINGERPRINT_COLUMNS[0], possible_duplicates
    ).join(possible_duplicates, FINGERPRINT_COLUMNS)
    occurrences = store(
        occurrences.selectExpr("node", "place", "if(is_candidate, line, NULL) AS line")
    )

    candidate_lines = (
        occurrences.filter("line IS NOT NULL")
        .groupBy("node")
        .agg(F.first("line").alias("line"))
    )
    items = store(_build_bitmap_sketches(candidate_lines, matching))
    unpack = partial(_shingle_lists, matching=matching)
    predicate = LinkPredicate(
        _passes_bitmap_filter,
        F.array_distinct,
        matching.min_percent,
        is_coarse=True,
        unpack=unpack,
    )
    roots = cluster_buckets(bucket_members, items, predicate, store)

    clustered = store(
        occurrences.join(roots, "node", "left").selectExpr(
            "coalesce(root, node) AS root", "place"
        )
    )
    first_occurrences = aggregate_for_skew_join(
        clustered, "root", F.min("place").alias("kept_place")
    )
    duplicates = (
        clustered.join(first_occurrences, "root")
        .filter("place != kept_place")
        .select("place.*")
    )
    return duplicates.groupBy("doc_key").agg(
        F.sort_array(F.collect_set("position")).alias("removed_lines")
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its fingerprint and corpus position (`place`)."""
    raw_line = F.col("raw")
    # Trimming a set of characters is slow, so only trim lines that need it.
    needs_trim = reduce(
        or_,
        (raw_line.startswith(char) | raw_line.endswith(char) for char in WHITESPACE),
    )
    line = F.when(needs_trim, F.btrim(raw_line, F.lit(WHITESPACE))).otherwise(raw_line)
    return (
        texts.select(
            "doc_key", F.posexplode(F.split("text", "\n")).alias("position", "raw")
        )
        .select(F.struct("doc_key", "position").alias("place"), line.alias("line"))
        .filter("line != ''")
        .selectExpr("*", "xxhash64(1, line) AS hash_1", "xxhash64(2, line) AS hash_2")
    )


def _encode_line(line: Column) -> Column:
    return F.coalesce(F.encode(line, ENCODING), F.lit(b""))


def _shingle_starts(last: Column, step: int) -> Column:
    """Return the byte position of every `step`-th shingle in a line, up to position `last`."""
    return F.sequence(F.lit(1), last, F.lit(CHARACTER_BYTES * step))


def _last_shingle_start(encoded_line: Column, matching: LineMatchConfig) -> Column:
    """Return the byte position of the last shingle. A line shorter than a shingle counts as one shingle."""
    return F.greatest(F.length(encoded_line) - matching.shingle_bytes + 1, F.lit(1))


def _shingle_exprs(
    encoded_column: str, last: str, matching: LineMatchConfig, count: int
) -> list[str]:
    """Build SQL expressions for `count` consecutive shingles from column `start`, clamped to the last shingle."""
    starts = [
        f"least(start + {CHARACTER_BYTES * index}, {last})" for index in range(count)
    ]
    return [
        f"substring({encoded_column}, {start}, {matching.shingle_bytes})"
        for start in starts
    ]


def _shingle_lists(
    rows: DataFrame, lines: list[str], matching: LineMatchConfig
) -> DataFrame:
    """Replace each column in `lines` with an array of its 64-bit shingle hashes, including duplicates.

    The remaining columns form the row key. Spark interprets higher-order array functions, so it is
    faster to hash in wide rows and aggregate them. Repartitioning by the leading key first avoids
    shuffling the shingles.
    """
    keys = [name for name in rows.columns if name not in lines]
    last_starts = {
        f"last_{name}": _last_shingle_start(F.col(name), matching) for name in lines
    }

    def hash_shingles(name: str, last: str) -> Column:
        hashes = [
            f"xxhash64({shingle})"
            for shingle in _shingle_exprs(name, last, matching, LIST_ROW_SHINGLES)
        ]
        return F.expr(f"array({', '.join(hashes)}) AS {name}")

    with configured(rows.sparkSession, ANSI_DISABLED_SETTINGS):
        return (
            rows.repartition(keys[0])
            .withColumns({name: _encode_line(F.col(name)) for name in lines})
            .withColumns(last_starts)
            .withColumn(
                "start",
                F.explode(
                    _shingle_starts(
                        reduce(F.greatest, map(F.col, last_starts)), LIST_ROW_SHINGLES
                    )
                ),
            )
            .select(*keys, *map(hash_shingles, lines, last_starts))
            .groupBy(*keys)
            .agg(*(F.flatten(F.collect_list(name)).alias(name) for name in lines))
        )


def _shingle_rows(
    lines: DataFrame, keys: list[str], matching: LineMatchConfig, columns: list[str]
) -> DataFrame:
    """Explode lines into rows of 32-bit shingle hashes in `columns`, padding with each line's last shingle.

    Unlike array functions, rows stay in whole-stage codegen, and wide rows avoid most hash aggregate lookups.
    """
    hashes = [
        f"hash({shingle})"
        for shingle in _shingle_exprs("characters", "last", matching, len(columns))
    ]
    with configured(lines.sparkSession, ANSI_DISABLED_SETTINGS):
        return (
            lines.select(*keys, _encode_line(F.col("line")).alias("characters"))
            .withColumn("last", _last_shingle_start(F.col("characters"), matching))
            .withColumn(
                "start", F.explode(_shingle_starts(F.col("last"), len(columns)))
            )
            .selectExpr(*keys, *hashes)
            .toDF(*keys, *columns)
        )


def _compute_lsh_bands(
    distinct_lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Replace `line` with its LSH `bands`. The input is partitioned by fingerprint, so shingles are not shuffled.

    Each MinHash permutation multiplies the hashes by its own random odd number, modulo 2 ** 32. Every bit of
    a hash then affects its rank, so permutations select shingles independently even for lines with few shingles.
    """
    keys = [*FINGERPRINT_COLUMNS, "copies"]
    n_permutations = matching.bands * matching.band_rows
    rng = random.Random(0)
    multipliers = [rng.getrandbits(32) | 1 for _ in range(n_permutations)]
    permuted_hashes = [
        [f"{name} * int({multiplier})" for name in SIGNATURE_ROW]
        for multiplier in multipliers
    ]
    minhashes = [f"min(least({', '.join(hashes)}))" for hashes in permuted_hashes]
    bands = [
        f"xxhash64({band}, {', '.join(minhashes[band :: matching.bands])})"
        for band in range(matching.bands)
    ]
    rows = _shingle_rows(distinct_lines, keys, matching, SIGNATURE_ROW)
    # The multipliers and products intentionally overflow at 32 bits.
    with configured(distinct_lines.sparkSession, ANSI_DISABLED_SETTINGS):
        return rows.groupBy(*keys).agg(F.expr(f"array({', '.join(bands)}) AS bands"))


def _build_bitmap_sketches(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each line's text as `content`, and its shingle bitmap and Hamming tolerance (`leeway`) as `summary`."""

    def aggregate_word(index: int) -> Column:
        # The hash's low six bits select the bit (shifts ignore the rest); its top four bits select the word.
        bits = [
            f"shiftleft(1L >> (({name} ^ ({index} << 28)) >>> 28), {name})"
            for name in BITMAP_ROW_COLUMNS
        ]
        return F.expr(f"bit_or({' | '.join(bits)}) AS {BITMAP_COLUMNS[index]}")

    rows = _shingle_rows(lines, ["node"], matching, BITMAP_ROW_COLUMNS)
    bitmaps = rows.groupBy("node").agg(*map(aggregate_word, range(len(BITMAP_COLUMNS))))
    bitmaps = bitmaps.withColumn(
        "set_bits", sum(F.bit_count(name) for name in BITMAP_COLUMNS)
    )
    summary = F.struct(
        *BITMAP_COLUMNS, _hamming_tolerance(F.col("set_bits"), matching).alias("leeway")
    )
    return lines.join(bitmaps, "node").select(
        "node", F.col("line").alias("content"), summary.alias("summary")
    )


def _hamming_tolerance(set_bits: Column, matching: LineMatchConfig) -> Column:
    """Return the Hamming distance allowed at the similarity threshold for bitmaps with `set_bits` bits set.

    The shingle count is estimated from the set bits. Each shingle in the symmetric difference adds to the
    distance unless it collides with a shared bit. Allows four standard deviations above the expected distance.
    """
    estimated_shingles = BITMAP_BITS * F.log(
        (BITMAP_BITS + 0.5) / (BITMAP_BITS + 0.5 - set_bits)
    )
    unshared_fraction = (100 - matching.min_percent) / (100 + matching.min_percent)
    no_collision_prob = F.exp(
        -estimated_shingles * (1 - unshared_fraction) / BITMAP_BITS
    )
    expected_distance = 2 * estimated_shingles * unshared_fraction * no_collision_prob
    return (
        expected_distance + 4 * F.sqrt(expected_distance * (1 - no_collision_prob)) + 1
    )


def _passes_bitmap_filter(one: Column, other: Column) -> Column:
    hamming_distance = sum(
        F.bit_count(one[word].bitwiseXOR(other[word])) for word in BITMAP_COLUMNS
    )
    return 2 * hamming_distance <= one.leeway + other.leeway
