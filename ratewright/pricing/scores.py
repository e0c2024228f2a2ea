"""Models trained on historical experience to score later policy terms."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from ratewright.analytics.policy_history import with_renewal
from ratewright.functions.amounts import publish
from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    aliased_sql,
)
from ratewright.plans.book import Book
from ratewright.plans.quarterly import coverage_total_expr
from ratewright.plans.vehicles import get_term_spans
from ratewright.pricing.multiplicative import fit_factors
from ratewright.sources.schemas import VEHICLE_TABLE
from ratewright.sources.scratch import materialize
from ratewright.study import STUDY, Study

# A fit should stop at the convergence tolerance. Reaching this limit is treated as a failure.
MAX_ITERATIONS = 1000

RISK_ATTRIBUTES = (
    "undwrtg_tier",
    "max_exp",
    "fincl_resp_grp",
    "terr",
    "full_cvg_flg",
    "homeowner",
    "singlemulticar",
    "bi_lmt",
)

# Categorical features for the renewal model, aggregated from each term's own vehicle rows.
RENEWAL_FEATURES = {
    **apply_template(
        "max({})",
        [
            "undwrtg_tier",
            "fincl_resp_grp",
            "pay_pln",
            "paid_in_full_dscnt_flg",
            "full_cvg_flg",
            "rcf_rnwl_cap_fctr",
        ],
    ),
    "companion": "substring_index(max(ho_lvl_typ), '_', 1)",
    "months": "string(max(pol_term))",
    "vehicles": "string(least(count(*), 4))",
    "years_insured": "string(least(coalesce(datediff(max(cur_term_eff_dt), min(orgl_pol_eff_dt)) div 365, -1), 6))",
}


def loss_cost_scores(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    first_scored_quarter: int = 202401,
    attributes: Sequence[str] = RISK_ATTRIBUTES,
) -> DataFrame:
    """Predict loss per car-year by term and quarter from `first_scored_quarter` on, training on earlier quarters.

    Relativities are fitted to claim counts, which are robust to large losses. The base rate
    is then calibrated so that predicted loss equals actual loss over the training period.
    """
    book = Book(spark, folder, study.without_onlevel())
    outcome_exprs = aliased_sql(
        cents_loss=f"greatest({coverage_total_expr('cents_loss', study)}, 0)",
        claims=coverage_total_expr("rptxcwop", study),
    )
    experience_df = (
        book.experience_with(*attributes)
        .filter("ticks_ee_pd > 0")
        .selectExpr("pol_pk", "yyyyqt", "ticks_ee_pd", *outcome_exprs, *attributes)
    )
    experience_df = materialize(experience_df, "scored-rows")

    training_groups = experience_df.filter(f"yyyyqt < {first_scored_quarter}").groupBy(
        *attributes
    )
    cells_df = materialize(
        publish(
            training_groups.agg(
                *aliased_columns(
                    apply_template("sum({})", ["ticks_ee_pd", "cents_loss", "claims"])
                )
            )
        ),
        "training-cells",
    )
    factors = fit_factors(
        cells_df, attributes, "claims", "ee_pd", penalty=10.0, tolerance=1e-2
    )
    base_rate = (
        factors.score(cells_df)
        .selectExpr("coalesce(sum(loss) / sum(ee_pd * relativity), 0)")
        .first()[0]
    )

    scored_df = factors.score(experience_df.filter(f"yyyyqt >= {first_scored_quarter}"))
    prediction_exprs = aliased_sql(
        predicted_pure_premium=f"{literal(base_rate)} * relativity"
    )
    return publish(
        scored_df.selectExpr(
            "pol_pk", "yyyyqt", "ticks_ee_pd", "cents_loss", *prediction_exprs
        )
    )


def renewal_scores(
    spark: SparkSession,
    folder: str,
    study: Study = STUDY,
    first_scored_expiry: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict renewal probability for later terms by logistic regression on those expiring before the cutoff."""
    book = Book(spark, folder, study)
    keys = ["pol_num", "pol_pk"]
    labels_df = with_renewal(get_term_spans(book.earning), study).select(
        *keys, "expiry_dt", "renewed"
    )
    features_df = (
        book.table(VEHICLE_TABLE).groupBy(*keys).agg(*aliased_columns(RENEWAL_FEATURES))
    )
    terms_df = materialize(
        labels_df.join(features_df, keys).fillna("unknown", list(RENEWAL_FEATURES)),
        "renewal-terms",
    )

    # Feature hashing avoids a pass to index the categories. Unseen ones get zero weight, barring collisions.
    encoded_df = FeatureHasher(
        inputCols=list(RENEWAL_FEATURES), outputCol="features", numFeatures=2**13
    ).transform(terms_df)
    in_scoring_period = f"expiry_dt >= {literal(first_scored_expiry)}"
    training_df = encoded_df.filter(f"NOT {in_scoring_period}").selectExpr(
        "features", "double(renewed) AS label"
    )
    scoring_df = encoded_df.filter(in_scoring_period)
    training_count = training_df.count()
    if not training_count:
        return scoring_df.selectExpr(
            *labels_df.columns, *aliased_sql(renewal_probability="0.5D")
        )

    regression = LogisticRegression(
        family="binomial",
        regParam=20 / training_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-5,
    )
    model = regression.fit(training_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the renewal model did not settle in {MAX_ITERATIONS} iterations"
        )
    predictions_df = model.transform(scoring_df)
    return predictions_df.select(
        *labels_df.columns,
        vector_to_array("probability")[1].alias("renewal_probability"),
    )
