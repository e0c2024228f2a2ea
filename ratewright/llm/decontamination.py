"""Benchmark contamination detection by MinHash containment search. Uses only built-in Spark functions.

A short item has near-zero Jaccard similarity with a long document that fully contains it, so
fixed-length signatures would miss the pair. Instead, items are partitioned by size:

1. A partition's maximum size sets the length k of its items' bottom-k MinHash signatures, long
   enough that any document meeting the containment threshold must contain part of the signature.
2. The largest hash in those signatures is the partition's ceiling. A document's signature is its
   smallest hashes, up to the ceilings of the partitions whose items it is long enough to contain.
3. The signatures are joined, and candidate pairs with enough hits to reach the threshold are
   verified by exact shingle containment.

There are no false negatives: every pair at or above the threshold is found.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.documents import prepare_texts
from ratewright.llm.workspace import Store, workspace
from ratewright.operators.joins import fits_broadcast
from ratewright.sources.scratch import materialize

WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
# Signature length exceeds the allowed missing shingles by this much, so one chance hit does not create a candidate.
GUARANTEED_HITS = 3


@dataclass(frozen=True)
class ContainmentConfig:
    """A document matches an item if it contains at least `min_percent` of the item's distinct word shingles."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word or more, and min_percent must be from 1 to 100"
            )

    def may_miss(self, size: Column) -> Column:
        """Return the maximum number of an item's shingles that a matching document may be missing."""
        return F.floor(size * (100 - self.min_percent) / 100)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Find benchmark items (`item_id`, `text`) in documents, returning distinct (`doc_id`, `item_id`, `containment`) rows.

    Words are runs of letters and digits, compared in lower case. An item shorter than the shingle
    width is a single shingle and matches every document that contains its words consecutively. Null
    texts and texts without words match nothing. Null and duplicate ids are passed through unchanged.
    """
    matches = _find_matches(prepare_texts(docs), benchmark, config).join(
        _tokenize_benchmark(benchmark), "item"
    )
    return matches.select("doc_key.doc_id", "item_id", "containment").distinct()


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Report `doc_id`, `contaminated`, `n_items` (duplicate items count once) and maximum `containment` per input row."""
    texts = prepare_texts(docs)
    aggregates = F.count("*").alias("n"), F.max("containment").alias("top")
    match_stats = (
        _find_matches(texts, benchmark, config).groupBy("doc_key").agg(*aggregates)
    )
    return texts.join(match_stats, "doc_key", "left").selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "coalesce(top, 0D) AS containment",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving the input schema."""
    texts = prepare_texts(docs)
    return texts.join(
        _find_matches(texts, benchmark, config), "doc_key", "anti"
    ).select("row.*")


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return the verified matches as materialised rows of `doc_key`, `item` and `containment`."""
    with workspace(texts.sparkSession, "decontamination") as store:
        items = (
            _tokenize_benchmark(benchmark)
            .filter(F.size("words") > 0)
            .groupBy("item")
            .agg(F.first("words").alias("words"))
        )
        width = F.least(F.size("words"), F.lit(config.shingle_words)).alias("width")
        items = store(
            items.select(
                "item", width, _shingle_set([config.shingle_words]).alias("shingles")
            )
        )
        # Documents are shingled at every distinct item width, of which there are at most `shingle_words`.
        widths = sorted(
            row.width for row in items.select("width").distinct().collect()
        ) or [config.shingle_words]
        signatures = store(_item_signatures(items, config, store))

        doc_signatures = _document_signatures(texts, signatures, config, widths)
        index = signatures.select("shingle", "item", "needed")
        hits = doc_signatures.join(
            F.broadcast(index) if fits_broadcast(index) else index.hint("merge"),
            "shingle",
        )
        # Duplicate shingles in a document are counted each time, which can only add candidates.
        candidates = store(
            hits.groupBy("doc_key", "item", "needed").count().filter("count >= needed")
        )

        candidate_docs = (
            texts.select("doc_key", "text")
            .dropDuplicates(["doc_key"])
            .join(candidates, "doc_key", "semi")
        )
        candidate_docs = candidate_docs.select("doc_key", _tokenize_text()).select(
            "doc_key", _shingle_set(widths).alias("held")
        )
        pairs = store(candidate_docs).join(candidates, "doc_key").join(items, "item")
        overlap = F.size(F.array_intersect("held", "shingles")).cast("long")
        size = F.size("shingles")
        matches = pairs.filter(overlap >= size - config.may_miss(size.cast("long")))
        return materialize(
            matches.select("doc_key", "item", (overlap / size).alias("containment")),
            "benchmark-matches",
        )


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return `item_id`, `words` and `item`, a digest of the words that identifies duplicate items."""
    return benchmark.select("item_id", _tokenize_text()).withColumn(
        "item", F.unhex(F.md5(F.array_join("words", " ")))
    )


def _tokenize_text() -> Column:
    return F.array_remove(
        F.split(F.lower(F.col("text").cast("string")), WORD_SEPARATOR), ""
    ).alias("words")


def _shingle_starts(width: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash the shingle at `start`. Out-of-range words are null, which `xxhash64` ignores."""
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(width)))


def _shingle_set(widths: list[int]) -> Column:
    def hash_shingles(width: int) -> Column:
        return F.transform(
            _shingle_starts(width), lambda start: _shingle_hash(start, width)
        )

    return F.array_distinct(F.concat(*map(hash_shingles, widths)))


def _item_signatures(
    items: DataFrame, config: ContainmentConfig, store: Store
) -> DataFrame:
    """Build item signatures: one row per `shingle`, with the item's size `partition` and the hit count `needed`.

    Shingles shared by several items, such as boilerplate question prefixes, rank last so that a
    common phrase does not pair all of those items with every document that contains it.
    """
    size = F.col("size")
    shingles = items.selectExpr(
        "item", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shingle_counts = store(shingles.groupBy("shingle").agg(F.count("*").alias("uses")))
    max_size = F.pow(2, F.ceil(F.log2(size))).cast("long")
    signature_length = F.least(size, config.may_miss(max_size) + GUARANTEED_HITS)
    return (
        shingles.join(shingle_counts, "shingle")
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("item").orderBy("uses", "shingle")),
        )
        .filter(F.col("rank") <= signature_length)
        .select("shingle", "item", "size")
        .withColumns(
            {"partition": max_size, "needed": signature_length - config.may_miss(size)}
        )
    )


def _document_signatures(
    texts: DataFrame,
    signatures: DataFrame,
    config: ContainmentConfig,
    widths: list[int],
) -> DataFrame:
    """Return `doc_key` and each `shingle` up to the ceiling of any partition the document is long enough to match."""
    min_overlap = F.min(F.col("size") - config.may_miss(F.col("size"))).alias("fewest")
    # Safe to collect: at most one row per power of two.
    partitions = (
        signatures.groupBy("partition")
        .agg(F.max("shingle").alias("ceiling"), min_overlap)
        .collect()
    )
    ceiling = F.lit(None).cast("long")
    for partition in sorted(partitions, key=lambda row: row.ceiling):
        ceiling = F.when(
            F.size("words") >= partition.fewest, partition.ceiling
        ).otherwise(ceiling)
    shingles = F.array(*(_shingle_hash(F.col("start"), width) for width in widths))
    return (
        texts.select("doc_key", _tokenize_text())
        .select(
            "doc_key",
            "words",
            ceiling.alias("ceiling"),
            F.explode(_shingle_starts(min(widths))).alias("start"),
        )
        # This explode blocks predicate pushdown, which would otherwise compute each hash twice.
        .select("doc_key", "ceiling", F.explode(shingles).alias("shingle"))
        .filter("shingle <= ceiling")
        .drop("ceiling")
    )
