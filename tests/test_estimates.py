"""Tests for estimates and fitted models against exact values, optimality conditions and held-out data."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from ratewright.analytics.in_force import approx_policy_counts
from ratewright.analytics.large_losses import approx_severity_quantiles
from ratewright.functions.expressions import aliased_columns
from ratewright.pricing import multiplicative, rate_change, regions, scores
from tests.books import make_dirty_tables, write_landing_tables
from tests.comparing import make_dataframe

NULL = "<null>"


def to_pandas(data) -> pd.DataFrame:
    """Convert a Spark DataFrame or row list to pandas, with decimals as floats and null strings as `NULL`."""
    pdf = pd.DataFrame(data if isinstance(data, list) else data.toArrow().to_pylist())
    for column in pdf.select_dtypes(object):
        dtype = pd.api.types.infer_dtype(pdf[column])
        pdf[column] = (
            pdf[column].astype(float)
            if dtype == "decimal"
            else pdf[column].fillna(NULL)
        )
    return pdf


def fitted_values(pdf: pd.DataFrame, factors: pd.DataFrame) -> pd.Series:
    """Return each row's base value multiplied by its factors. `pdf` must have a null `base` column."""
    fitted = pd.Series(1.0, pdf.index)
    for attribute, levels in factors.groupby("attribute"):
        fitted *= pdf.join(
            levels.set_index(["cvg", "attribute_value"]).factor, on=["cvg", attribute]
        ).factor
    return fitted


def assert_stationary(
    pdf: pd.DataFrame, factors: pd.DataFrame, score: pd.Series, count_col: str
) -> None:
    """Assert first-order optimality: each level's summed log-likelihood gradient equals its penalty gradient."""
    for attribute, levels in factors.groupby("attribute"):
        sums = (
            pdf.assign(score=score)
            .groupby(["cvg", attribute])[["score", count_col]]
            .sum()
        )
        levels = levels.set_index(["cvg", "attribute_value"]).sort_index()
        assert list(levels.index) == list(sums.index) and list(
            levels[count_col]
        ) == list(sums[count_col])
        assert list(sums.score) == pytest.approx(
            list(np.log(levels.factor) * (attribute != "base")), abs=1e-7
        )


def test_model_recovers_known_factors_and_scores_unseen_levels(spark):
    size_factors = {"small": 1.0, "large": 1000.0, None: 3.0}
    kind_factors = {"it's": 1.0, "${x}": 0.5}
    rows = [
        (size, kind, 7.0, 7 * 0.2 * size_factors[size] * kind_factors[kind])
        for size in size_factors
        for kind in kind_factors
    ]
    cells_df = make_dataframe(
        spark, "size string, kind string, exposure double, claims double", rows
    )
    model = multiplicative.fit_factors(
        cells_df, ["size", "kind"], "claims", "exposure", penalty=1e-7, tolerance=1e-3
    )
    ratios = (
        model.score(cells_df)
        .selectExpr("exposure * base_factor * relativity / claims")
        .collect()
    )
    assert [row[0] for row in ratios] == pytest.approx([1] * len(rows), rel=1e-4)
    unseen_df = make_dataframe(spark, "size string, kind string", [("new", None)])
    assert model.score(unseen_df).first().relativity == 1


def test_fit_converges_with_trillions_of_claims(spark):
    cells_df = spark.range(600).selectExpr(
        "string(id % 20) AS a", "string(id div 20) AS b", "1e9 * (1 + id % 7) AS n"
    )
    model = multiplicative.fit_factors(cells_df, ["a", "b"], "n", "3e10")
    balance_df = (
        model.score(cells_df)
        .groupBy("a")
        .agg(*aliased_columns(ratio="sum(3e10 * base_factor * relativity) / sum(n)"))
    )
    assert [row.ratio for row in balance_df.collect()] == pytest.approx(
        [1] * 20, rel=1e-9
    )


def test_fit_supports_high_cardinality_attribute(spark):
    cells_df = spark.range(30_000).selectExpr(
        "string(id div 3) AS code", "string(id % 3) AS tier", "id % 7 AS n"
    )
    scored_df = multiplicative.fit_factors(cells_df, ["code", "tier"], "n", "2").score(
        cells_df
    )
    gradients_df = scored_df.groupBy("code").agg(
        *aliased_columns(
            slope="sum(n - 2 * base_factor * relativity) - ln(max(code_factor))"
        )
    )
    assert tuple(
        gradients_df.selectExpr("count(*)", "max(abs(slope)) < 1e-6").first()
    ) == (10_000, True)


@pytest.mark.parametrize(
    "rows",
    [
        [(100.0, 80.0)],
        [(64.0, 1e9), (36.0, 0.01)],
        [(1e-2, 1e9), (1e9, 1e-2), (5.0, 5.0)],
        [(100.0, 100.0)] * 50,
    ],
    ids=["one term", "flat at the target", "extreme ratios", "equal terms"],
)
def test_capped_rate_change_reaches_target_for_degenerate_books(spark, rows):
    terms_df = make_dataframe(
        spark, "current_premium double, onlevel_premium double", rows
    )
    change_df = rate_change.cap_rate_change(terms_df, 1.06, 0.9, 1.15).selectExpr(
        "sum(new_premium) / sum(current_premium)"
    )
    assert change_df.first()[0] == pytest.approx(1.06, rel=1e-9)


def test_future_losses_do_not_leak_into_loss_cost_scores(
    spark, tmp_path, awkward_folder
):
    tables = make_dirty_tables(seed=1)
    training_losses = [
        row for row in tables["t_loss_reserve"] if str(row["acc_mo"]) < "2024"
    ]
    folders = (
        awkward_folder,
        write_landing_tables(tmp_path, **{**tables, "t_loss_reserve": training_losses}),
    )
    full_pdf, truncated_pdf = (
        to_pandas(scores.loss_cost_scores(spark, folder).orderBy("pol_pk", "yyyyqt"))
        for folder in folders
    )
    assert full_pdf.loss.sum() > 0 == truncated_pdf.loss.sum()
    assert list(full_pdf.predicted_pure_premium) == pytest.approx(
        list(truncated_pdf.predicted_pure_premium)
    )


def test_assigns_one_region_per_distinct_point_when_fewer_than_k(spark):
    points_df = make_dataframe(
        spark, "x double, y double", [(2.0, 0.0), (1.0, 5.0), (2.0, 0.0)]
    )
    assert [
        row.region
        for row in regions.cluster_points(points_df, "x", "y", 8, seed=1).collect()
    ] == [2, 1, 2]


def test_replaces_centers_of_empty_clusters(spark):
    points_df = make_dataframe(
        spark, "x double, y double", [(0.0, 0.0), (1.0, 0.0), (10.0, 0.0), (20.0, 0.0)]
    )
    with patch.object(regions, "KMeans") as mock_kmeans:
        mock_kmeans().fit().clusterCenters.return_value = [
            (0.5, 0.0),
            (500.0, 0.0),
            (900.0, 0.0),
        ]
        assert [
            row.region
            for row in regions.cluster_points(points_df, "x", "y", 3, seed=1).collect()
        ] == [1, 1, 2, 3]
