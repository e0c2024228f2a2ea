"""Connected components of similarity graphs, computed without enumerating all pairs in a duplicate cluster.

Joins here are many-to-one with a dedicated shuffle on both sides, the plan shape that lets adaptive
query execution (AQE) split skewed keys. The only many-to-many join is tiled explicitly.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.workspace import Store

TILE_SIDE = 64
PARITY_WORDS = 64
# The Bloom filter is broadcast, so its size is capped. Beyond the cap, its false positive rate rises.
SIEVE_KEYS_PER_WORD, SIEVE_WORDS = 8, 1 << 20


def _identity_prepare(rows: DataFrame, contents: list[str]) -> DataFrame:
    return rows


class LinkPredicate(NamedTuple):
    """Links two nodes if the Jaccard similarity of their shingles is at least `min_percent`."""

    may_link: Callable[
        [Column, Column], Column
    ]  # cheap prefilter on two summaries, with no false negatives
    shingles: Callable[
        [Column], Column
    ]  # extracts the distinct shingles from unpacked content
    min_percent: int
    is_coarse: bool = (
        False  # whether `may_link` also accepts pairs well below the threshold
    )
    unpack: Callable[[DataFrame, list[str]], DataFrame] = (
        _identity_prepare  # decodes the named packed content columns
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, in a form that can be joined back to heavily skewed data.

    AQE cannot split a join that reuses the aggregate's partitioning. The second grouping key prevents that reuse.
    """
    return df.groupBy(key, F.hash(key).alias("spread")).agg(*aggregates).drop("spread")


def bloom_prefilter(rows: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows whose `key`, a 64-bit hash, is in the materialised `lookup_keys`, plus a few false positives.

    Applying this Bloom filter before a selective join avoids shuffling and sorting most unmatched rows.
    """
    n_words = min(
        1 << (lookup_keys.count() // SIEVE_KEYS_PER_WORD).bit_length(), SIEVE_WORDS
    )
    word_index = F.col(key).bitwiseAND(n_words - 1)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({key} >>> {shift}))" for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = lookup_keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bitmask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        bitmask.bitwiseAND(F.col("sieve_bits")) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain).drop(
        *bloom_filter.columns
    )


def union_find(links: DataFrame, store: Store) -> DataFrame:
    """Map each `node` in the materialised links (`a`, `b`) to `root`, its component's minimum. Roots are omitted.

    Edges point from a node to a smaller one. In each iteration, a node keeps only its smallest
    parent and links its other parents to that one (union), while every edge is redirected to the
    grandparent (path halving). It converges when no edge changes, leaving one star graph per component.
    """
    edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = edges.filter("node != parent").withColumn("moved", F.lit(True))
    while not edges.filter("moved").isEmpty():
        min_parents = aggregate_for_skew_join(
            edges, "node", F.min("parent").alias("smallest")
        )
        updated_edges = (
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "grandparent"), "parent", "left")
            .selectExpr(
                "if(parent = smallest, node, smallest) AS a",
                "coalesce(grandparent, parent) AS b",
                "parent != smallest OR grandparent IS NOT NULL AS moved",
            )
            .filter("a != b")
        )
        endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias(
            "parent"
        )
        edges = store(
            updated_edges.groupBy(*endpoints).agg(F.max("moved").alias("moved"))
        )
    return edges.select("node", F.col("parent").alias("root"))


def filter_shared_buckets(
    postings: DataFrame, store: Store, are_rare: bool = False
) -> DataFrame:
    """Keep postings whose `bucket` has more than one posting, adding the count as `bucket_size`.

    Set `are_rare` when few postings share a bucket to apply a Bloom filter before the join. The result is the same.
    """
    bucket_sizes = store(
        postings.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return (
        bloom_prefilter(postings, "bucket", bucket_sizes) if are_rare else postings
    ).join(bucket_sizes, "bucket")


def cluster_buckets(
    members: DataFrame, items: DataFrame, predicate: LinkPredicate, store: Store
) -> DataFrame:
    """Run `union_find` over all pairs of nodes that share a bucket and satisfy `predicate`.

    Each member is first compared with its bucket's most representative node (the hub), which
    connects a cluster of near-duplicates in linear time. After that, only pairs still in different
    components are compared, so no connectivity is lost and bucket sizes need no cap.

    Args:
        members: materialised rows of `node`, `bucket` and `bucket_size`.
        items: materialised rows of `node`, a short `summary` and the full `content`.
    """
    hub_assignments = store(_pair_with_hubs(members))
    hub_pairs = hub_assignments.selectExpr("node AS a", "hub AS b").distinct()
    roots = union_find(_verify_pairs(hub_pairs, items, predicate, store), store)
    candidates = store(
        _cross_component_candidates(hub_assignments, roots, items, predicate, store)
    )
    if candidates.isEmpty():
        return roots

    # There are many candidate pairs over few nodes, so precompute the shingles once per node.
    candidate_items = items.join(
        candidates.selectExpr("explode(array(a, b)) AS node").distinct(), "node"
    )
    candidate_items = store(
        predicate.unpack(candidate_items, ["content"]).withColumn(
            "content", predicate.shingles(F.col("content"))
        )
    )
    set_predicate = predicate._replace(
        shingles=lambda content: content, unpack=_identity_prepare
    )
    new_links = _verify_pairs(candidates, candidate_items, set_predicate, store)
    return roots if new_links.isEmpty() else union_find(new_links.union(roots), store)


def _verify_pairs(
    pairs: DataFrame, items: DataFrame, predicate: LinkPredicate, store: Store
) -> DataFrame:
    """Return the matching pairs. Set sizes are materialised before filtering, or Spark would build each set twice."""
    for side in ("a", "b"):
        side_items = items.select("node", "summary", "content").toDF(
            side, f"summary_{side}", f"content_{side}"
        )
        pairs = pairs.join(side_items.hint("merge"), side)
    contents = ["content_a", "content_b"]
    candidates = pairs.filter(
        predicate.may_link(F.col("summary_a"), F.col("summary_b"))
    ).select("a", "b", *contents)
    # The difference of two similar sets is small, so it is cheaper to build than their intersection.
    intersection_size = "size(set_a) - size(array_except(set_a, set_b))"
    set_sizes = (
        predicate.unpack(candidates, contents)
        .select(
            "a",
            "b",
            *(
                predicate.shingles(F.col(f"content_{side}")).alias(f"set_{side}")
                for side in ("a", "b")
            ),
        )
        .selectExpr(
            "a",
            "b",
            f"{intersection_size} AS shared",
            "size(set_a) + size(set_b) AS total",
        )
    )
    return (
        store(set_sizes)
        .filter(f"100L * shared >= {predicate.min_percent}L * (total - shared)")
        .select("a", "b")
    )


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each non-hub member with its bucket's `hub`, the node with the largest total size over all its buckets."""
    weighted = members.withColumn(
        "weight", F.sum("bucket_size").over(Window.partitionBy("node"))
    )
    hubs = aggregate_for_skew_join(
        weighted, "bucket", F.max(F.struct("weight", "node"))["node"].alias("hub")
    )
    return members.join(hubs, "bucket").filter("node != hub")


def _cross_component_candidates(
    hub_assignments: DataFrame,
    roots: DataFrame,
    items: DataFrame,
    predicate: LinkPredicate,
    store: Store,
) -> DataFrame:
    """Generate candidate pairs that share a bucket but belong to different components.

    Only members outside a bucket's largest component need to be compared with the rest of the bucket.
    That cross product is split into tiles, which bounds the work per task regardless of bucket size.
    """
    labelled = hub_assignments.filter("bucket_size > 2").join(roots, "node", "left")
    labelled = store(
        labelled.selectExpr("bucket", "node", "coalesce(root, node) AS root")
    )
    component_sizes = labelled.groupBy("bucket", "root").count()
    mixed_buckets = (
        aggregate_for_skew_join(
            component_sizes,
            "bucket",
            F.max(F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("total"),
        )
        .filter("total > largest.count")
        .selectExpr(
            "bucket",
            "largest.root AS home",
            f"ceil((total - largest.count) / {TILE_SIDE}) AS tile_rows",
            f"ceil(total / {TILE_SIDE}) AS tile_columns",
        )
    )
    members = store(
        labelled.join(mixed_buckets, "bucket").join(
            items.select("node", "summary"), "node"
        )
    )
    fields = "node, root, summary"
    is_candidate = predicate.may_link(F.col("stray.summary"), F.col("other.summary"))
    if predicate.is_coarse:
        # Large buckets have many pairs just below the threshold, which only a finer sketch can prune.
        large_bucket_items = items.join(
            members.filter("tile_columns > 1").select("node").distinct(), "node"
        )
        members = members.join(
            store(_build_parity_sketches(large_bucket_items, predicate)).hint("merge"),
            "node",
            "left",
        )
        fields += ", parity"
        is_candidate &= _passes_parity_filter(
            F.col("stray.parity"), F.col("other.parity"), predicate.min_percent
        )
    minority_tiles = members.filter("root != home").selectExpr(
        "bucket",
        "pmod(xxhash64(node), tile_rows) AS tile_row",
        "explode(sequence(0, tile_columns - 1)) AS tile_column",
        f"struct({fields}) AS stray",
    )
    member_tiles = members.selectExpr(
        "bucket",
        "explode(sequence(0, tile_rows - 1)) AS tile_row",
        "pmod(xxhash64(node), tile_columns) AS tile_column",
        f"struct({fields}, root = home AS at_home) AS other",
    )
    return (
        minority_tiles.join(
            member_tiles.hint("merge"), ["bucket", "tile_row", "tile_column"]
        )
        .filter("other.at_home OR stray.root < other.root")
        .filter(is_candidate)
        .selectExpr(
            "least(stray.node, other.node) AS a",
            "greatest(stray.node, other.node) AS b",
        )
        .distinct()
    )


def _build_parity_sketches(items: DataFrame, predicate: LinkPredicate) -> DataFrame:
    """Build each node's `parity` sketch: its shingle count and a 64-word bitmap in which each shingle flips one bit."""
    contents = predicate.unpack(items.select("node", "content"), ["content"])
    shingles = contents.select(
        "node", F.explode(predicate.shingles(F.col("content"))).alias("shingle")
    )
    words = shingles.groupBy(
        "node", F.expr(f"int((shingle >> 6) & {PARITY_WORDS - 1}) AS index")
    ).agg(
        F.count("*").alias("shingles"),
        F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS word"),
    )
    word_exprs = ", ".join(
        f"bit_or(if(index = {index}, word, 0L))" for index in range(PARITY_WORDS)
    )
    return words.groupBy("node").agg(
        F.expr(
            f"struct(sum(shingles) AS shingles, array({word_exprs}) AS words) AS parity"
        )
    )


def _passes_parity_filter(left: Column, right: Column, min_percent: int) -> Column:
    """Prefilter on Hamming distance, a lower bound on the symmetric difference size. True if either sketch is null."""
    word_distances = F.zip_with(
        left.words, right.words, lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    hamming_distance = F.aggregate(word_distances, F.lit(0), lambda acc, x: acc + x)
    within_bound = hamming_distance * (100 + min_percent) <= (
        left.shingles + right.shingles
    ) * (100 - min_percent)
    return F.coalesce(within_bound, F.lit(True))
