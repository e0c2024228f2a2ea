"""Clustering of zip codes into rating regions with similar claim frequency."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    literals,
    aliased_sql,
    ratio,
)
from ratewright.operators.reshape import wide_column_names
from ratewright.plans.book import Book
from ratewright.sources.scratch import materialize
from ratewright.study import STUDY, Study

# Pseudocount added to both actual and expected claims to shrink a low-volume zip code's index toward 1.
PRIOR_CLAIMS = 5

# A cluster center has converged when it moves no more than this distance.
CONVERGENCE_TOLERANCE = 1e-4
MAX_ITERATIONS = 1000

Point = tuple[float, float]


def cluster_points(
    rows: DataFrame, x: str, y: str, regions: int, seed: int
) -> DataFrame:
    """Cluster rows with k-means, adding `region` and its centroid as `center_x` and `center_y`.

    Regions are numbered from 1 by ascending mean `x` and are never empty. Fewer than `regions` are
    returned only if there are too few distinct points.
    `rows` is scanned multiple times, so it should be materialized.
    """

    def distances_expr(centers: list[Point]) -> str:
        return (
            "array("
            + ", ".join(
                f"hypot({x} - {literal(cx)}, {y} - {literal(cy)})" for cx, cy in centers
            )
            + ")"
        )

    centers = [tuple(point) for point in rows.select(x, y).distinct().take(regions + 1)]
    if not centers:
        return rows.selectExpr(
            "*", *aliased_sql(region="int(NULL)", center_x=x, center_y=y)
        )
    num_clusters = min(len(centers), regions)
    if len(centers) > regions:
        points = rows.select(array_to_vector(F.array(x, y)).alias("features"))
        centers = (
            KMeans(
                k=regions, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
            )
            .fit(points)
            .clusterCenters()
        )

    # One iteration usually confirms convergence, but k-means can produce an empty cluster. If so,
    # reseed it with the point farthest from the remaining centers and iterate until convergence.
    for _ in range(MAX_ITERATIONS):
        nearest_expr = f"array_position({distances_expr(centers)}, array_min({distances_expr(centers)}))"
        clusters = (
            rows.groupBy(*aliased_columns(nearest=nearest_expr)).avg(x, y).collect()
        )
        means = {
            cluster_id: (mean_x, mean_y)
            for cluster_id, mean_x, mean_y in sorted(clusters)
        }
        if len(means) == num_clusters and all(
            math.dist(mean, centers[n - 1]) <= CONVERGENCE_TOLERANCE
            for n, mean in means.items()
        ):
            break
        centers = list(means.values())
        if len(centers) < num_clusters:
            min_distance = F.expr(f"array_min({distances_expr(centers)})")
            centers.append(
                tuple(rows.orderBy(min_distance.desc(), x, y).select(x, y).first())
            )
    else:
        raise RuntimeError(f"the regions did not settle in {MAX_ITERATIONS} passes")

    cluster_ids = sorted(means, key=means.get)
    center_xs, center_ys = (
        f"array({literals(axis)})" for axis in zip(*map(means.get, cluster_ids))
    )
    labeled = rows.selectExpr(
        "*",
        *aliased_sql(
            region=f"int(array_position(array({literals(cluster_ids)}), {nearest_expr}))"
        ),
    )
    return labeled.selectExpr(
        "*",
        *aliased_sql(
            center_x=f"{center_xs}[region - 1]", center_y=f"{center_ys}[region - 1]"
        ),
    )


def zip_risk_regions(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    regions: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster zip codes by their actual-to-expected claim ratios for property damage and comprehensive."""
    coverages = ("pd", "comp")
    zip_totals = (
        Book(spark, folder, study.without_onlevel())
        .experience_with("grgng_zip_cd")
        .filter("ticks_ee_pd > 0 AND grgng_zip_cd IS NOT NULL")
        .groupBy("grgng_zip_cd")
        .agg(
            *aliased_columns(
                apply_template(
                    "coalesce(sum({}), 0)",
                    wide_column_names(["ticks_ee", "rptxcwop"], coverages),
                )
            )
        )
    )
    # K-means initialization depends on row order, so sort for reproducible results.
    zip_totals = materialize(
        zip_totals.sortWithinPartitions("grgng_zip_cd"), "zip-codes"
    )
    frequency_exprs = {
        coverage: f"coalesce({ratio(f'sum(rptxcwop_{coverage})', f'sum(ticks_ee_{coverage})')}, 0)"
        for coverage in coverages
    }
    index_exprs = {}
    for coverage, frequency in (
        zip_totals.agg(*aliased_columns(frequency_exprs)).first().asDict().items()
    ):
        expected_claims = f"ticks_ee_{coverage} * {literal(frequency)}"
        index_exprs[f"{coverage}_index"] = (
            f"(rptxcwop_{coverage} + {PRIOR_CLAIMS}) / ({expected_claims} + {PRIOR_CLAIMS})"
        )
    clustered = cluster_points(
        zip_totals.selectExpr("grgng_zip_cd", *aliased_sql(index_exprs)),
        *index_exprs,
        regions,
        seed,
    )
    return clustered.withColumnsRenamed(
        {"center_x": "center_pd", "center_y": "center_comp"}
    )
