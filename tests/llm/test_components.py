"""Tests for union-find and clustering within buckets."""

import random

import pytest
from pyspark.sql import functions as F

from ratewright.llm.components import (
    LinkPredicate,
    cluster_buckets,
    filter_shared_buckets,
    bloom_prefilter,
    union_find,
)
from ratewright.llm.workspace import workspace
from ratewright.sources.files import HadoopPath
from tests.llm.corpora import components


@pytest.fixture
def store(spark):
    with workspace(spark, "test") as store:
        yield store


def test_union_find_uses_min_node_as_root_for_chain_and_star(spark, store):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (100, 500),
        (700, 700),
    ]
    roots = union_find(spark.createDataFrame(edges, "a long, b long"), store).collect()
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 300), 500], 100),
    }
    assert len(roots) == len(expected) and dict(roots) == expected


def test_large_bucket_keeps_edges_between_non_hub_nodes(spark, store):
    # Sliding ranges match only their close neighbours, forming three separate chains.
    shingle_sets = {
        node: frozenset(range(node + node // 50 * 100, node + node // 50 * 100 + 20))
        for node in range(150)
    }
    rows = [(node, 0, list(shingles)) for node, shingles in shingle_sets.items()]
    items_df = spark.createDataFrame(rows, "node long, summary int, content array<int>")
    members_df = store(
        filter_shared_buckets(items_df.select("node", F.lit(1).alias("bucket")), store)
    )
    predicate = LinkPredicate(
        lambda left, right: left == right, lambda content: content, 80, is_coarse=True
    )
    roots = dict(
        cluster_buckets(members_df, store(items_df), predicate, store).collect()
    )
    assert roots == {
        node: min(group)
        for node, group in components(shingle_sets).items()
        if node != min(group)
    }
    assert set(roots.values()) == {0, 50, 100}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumn("key", F.xxhash64(F.col("id") % 10_000))
    filtered_df = bloom_prefilter(df, "key", df.filter("id % 10 = 0"))
    ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == df.columns and len(ids) < 3_000
    assert sorted(n for n in ids if n % 10 == 0) == list(range(0, 20_000, 10))
    assert bloom_prefilter(df, "key", df.filter("id < 0")).isEmpty()


def test_saturated_bloom_filter_does_not_change_shared_buckets(
    spark, store, monkeypatch
):
    monkeypatch.setattr("ratewright.llm.components.SIEVE_WORDS", 2)
    postings_df = spark.range(1000).selectExpr(
        "id AS node", "xxhash64(id % 800) AS bucket"
    )
    actual = (
        filter_shared_buckets(postings_df, store, are_rare=True)
        .select("node", "bucket_size")
        .collect()
    )
    assert sorted(actual) == [(node, 2) for node in range(1000) if node % 800 < 200]


def test_workspace_deletes_intermediate_files_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark, "test") as store:
        files = store(spark.range(3)).inputFiles()
        raise ZeroDivisionError
    assert files and not any(HadoopPath(spark, file).exists() for file in files)
