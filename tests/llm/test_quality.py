"""Tests for document statistics, boosted trees, and quality classifier accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm.boosting import fit_forest
from ratewright.llm.quality import (
    classify_quality,
    text_statistics,
    train_quality_model,
    remove_low_quality,
)
from ratewright.llm.queries import quality_scores
from ratewright.sources.tables import read_table
from tests.llm.corpora import make_documents, make_random_text


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(pa.array(["go", "", "go go NOW!\ngo go NOW!\n\n#1"]))
    assert all(values[1] == 0 for values in statistics.values())
    expected = {
        "bytes": 25,
        "words": 7,
        "upper_case": 6 / 25,
        "symbols": 1 / 25,
        "stuttered_words": 2 / 7,
    }
    expected |= {"repeated_words": 4 / 7, "repeated_word_pairs": 2 / 7}
    expected |= {"repeated_lines": 1 / 3, "finished_lines": 2 / 3}
    assert {name: statistics[name][2] for name in expected} == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (samples[:, 0] * samples[:, 1] > 0).astype(float)
    forest = fit_forest(samples[:2000], labels[:2000])
    probabilities = forest.probabilities(samples[2000:])
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.93

    margin = forest.base
    for features, thresholds, leaves in zip(*forest[1:]):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[2000, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert probabilities[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_recall_per_class(spark, medium_folder):
    labels_df = read_table(spark, medium_folder, "labels")
    scores_df = (
        quality_scores(spark, medium_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    hits_df = scores_df.selectExpr("quality", "int(predicted = quality) AS hit")
    recall = dict(hits_df.groupBy("quality").avg("hit").collect())
    assert recall[1] >= 0.97 and recall[0] >= 0.9


def test_handles_edge_case_rows_and_invalid_labels(spark):
    rows = [
        (n, "BUY!! " * (n + 20) if n % 4 == 0 else make_random_text(n, n + 20))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, 1),
        (None, 0),
        (61, None),
        (62, 7),
        (999, 0),
    ]
    docs_df = make_documents(
        spark,
        [*rows, rows[1], (None, make_random_text(1, 300_000)), (100, None), (101, "")],
    )
    model = train_quality_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_examples=55,
    )
    scores = {
        row.doc_id: row.score for row in classify_quality(docs_df, model).collect()
    }
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[100] == scores[101]
    )
    filtered_df = remove_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(
        row.doc_id for row in filtered_df.filter("doc_id < 100").collect()
    ) == [1, *(n for n in range(80) if n % 4)]


def test_model_trained_without_labels_accepts_all_documents(spark):
    docs_df = make_documents(spark, [(1, "text")])
    model = train_quality_model(
        docs_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert tuple(classify_quality(docs_df, model).first()) == (
        1,
        pytest.approx(0.75),
        1,
    )
