"""Multiplicative rating models: a base rate times one factor per attribute value.

The fit uses Newton's method to maximize the Poisson log-likelihood with a ridge penalty on the log
factors. In each iteration, Spark scores the cells and sums the fitted values for each co-occurring
pair of attribute values. Only those sums are collected to the driver. The Newton step is solved by
conjugate gradients without building a dense matrix, so high-cardinality attributes are supported.
Multiple models, such as one per coverage, are fitted in the same passes over the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ratewright.functions.expressions import (
    apply_template,
    aliased_columns,
    literal,
    aliased_sql,
)
from ratewright.operators.joins import fits_broadcast, key_join
from ratewright.operators.reshape import unpivot_columns
from ratewright.sources.scratch import materialize

BASE = "base"

MAX_ITERATIONS = 100
MAX_LOG_STEP = 2.0

# Relative rounding error when summing many doubles. With billions of claims, this limits convergence.
SUMMATION_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Factors:
    """Fitted factors for one or more multiplicative models.

    Attributes:
        table: Columns `model`, `attribute`, `value` and `factor`. Base rates use the attribute `BASE`.
        model_column: Column or SQL expression that selects the model for each row.
    """

    table: DataFrame
    attributes: Sequence[str]
    model_column: str

    def score(self, df: DataFrame) -> DataFrame:
        """Add `base_factor`, each `<attribute>_factor`, and `relativity`, the product of the attribute factors.

        Unseen values default to a factor of 1.
        """
        factor_columns = [
            f"{attribute}_factor" for attribute in (BASE, *self.attributes)
        ]
        joined = _join_parameters(
            df.selectExpr("*", *aliased_sql(_model=self.model_column)),
            self.table,
            self.attributes,
            "factor",
        )
        filled = joined.selectExpr(
            *df.columns, *aliased_sql(apply_template("coalesce({}, 1)", factor_columns))
        )
        return filled.selectExpr(
            "*", *aliased_sql(relativity=" * ".join(factor_columns[1:]))
        )


class _SparseHessian(NamedTuple):
    """Upper triangle of the symmetric Hessian in coordinate (COO) format.

    Each entry is the sum of fitted values over the cells that use both parameters.
    """

    first: np.ndarray
    second: np.ndarray
    fitted: np.ndarray

    def diagonal(self, size: int) -> np.ndarray:
        return np.bincount(self.first, self.fitted * (self.first == self.second), size)

    def off_diagonal_times(self, vector: np.ndarray) -> np.ndarray:
        off_diagonal = self.fitted * (self.first != self.second)
        upper_product = np.bincount(
            self.first, off_diagonal * vector[self.second], len(vector)
        )
        return upper_product + np.bincount(
            self.second, off_diagonal * vector[self.first], len(vector)
        )


def fit_factors(
    cells: DataFrame,
    attributes: Sequence[str],
    observed: str,
    exposure: str,
    *,
    model_column: str = "''",
    penalty: float = 1.0,
    tolerance: float = 1e-5,
) -> Factors:
    """Fit `observed` ~ `exposure` * base * factors for each value of `model_column`.

    `cells` should be materialized and pre-aggregated by its string `attributes`. Models with no
    positive observed total are skipped. Fitting stops at the first step that changes no log factor by
    more than `tolerance`. Newton's method converges quadratically, so the remaining error is much smaller.
    """
    measure_exprs = {
        "_observed": f"double({observed})",
        "_exposure": f"double({exposure})",
    }
    cells = cells.selectExpr(
        *attributes, *aliased_sql(measure_exprs, _model=model_column)
    )
    value_exprs = {BASE: "string(NULL)", **apply_template("{}", attributes)}
    # One row per parameter, indexed in model order with each model's base first.
    slot_expr = f"row_number() OVER (ORDER BY model, attribute != '{BASE}', attribute, value) - 1"
    parameters = materialize(
        unpivot_columns(
            cells,
            ["_model AS model", *measure_exprs],
            value_exprs,
            "attribute",
            "value",
        )
        .groupBy("model", "attribute", "value")
        .agg(*aliased_columns(apply_template("sum({})", measure_exprs)))
        .selectExpr(
            "*",
            *aliased_sql(is_observed="max(_observed) OVER (PARTITION BY model) > 0"),
        )
        .filter("is_observed")
        .selectExpr("*", *aliased_sql(slot=slot_expr)),
        "parameters",
    )
    levels = (
        parameters.selectExpr(
            "slot", f"attribute = '{BASE}' AS is_base", *measure_exprs
        )
        .toArrow()
        .sort_by("slot")
    )
    log_factors = np.zeros(0)
    if len(levels):
        slot_columns = [f"{attribute}_slot" for attribute in (BASE, *attributes)]
        encoded_cells = (
            _join_parameters(cells, parameters, attributes, "slot")
            .select("_exposure", *slot_columns)
            .dropna()
        )
        is_base, observed_totals, exposures = (
            levels[name].to_numpy() for name in ("is_base", *measure_exprs)
        )
        log_factors = np.log(
            np.divide(
                observed_totals,
                exposures,
                out=np.ones(len(observed_totals)),
                where=is_base,
            )
        )
        log_factors = _fit_newton(
            materialize(encoded_cells, "encoded-cells"),
            log_factors,
            observed_totals,
            is_base,
            penalty,
            tolerance,
        )
    table = parameters.selectExpr(
        "model",
        "attribute",
        "value",
        *aliased_sql(factor=f"exp(get({_array_literal(log_factors)}, slot))"),
    )
    return Factors(table, attributes, model_column)


def _array_literal(values: np.ndarray) -> str:
    """Return a constant array expression, encoded as JSON so Spark does not parse each element as SQL."""
    return f"from_json({literal(json.dumps(values.tolist()))}, 'array<double>')"


def _join_parameters(
    df: DataFrame, parameters: DataFrame, attributes: Sequence[str], column: str
) -> DataFrame:
    """Add `<attribute>_<column>` for the base and each attribute of the model in `_model`."""
    join_hint = "broadcast" if fits_broadcast(parameters) else "merge"
    for attribute in (BASE, *attributes):
        join_keys = (
            {"_model": "model"}
            if attribute == BASE
            else {"_model": "model", attribute: "value"}
        )
        select_exprs = aliased_sql({**join_keys, f"{attribute}_{column}": column})
        lookup = parameters.filter(f"attribute = {literal(attribute)}").selectExpr(
            *select_exprs
        )
        df = key_join(
            df, lookup.hint(join_hint), list(join_keys), "left", null_safe=True
        )
    return df


def _fit_newton(
    encoded_cells: DataFrame,
    initial_guess: np.ndarray,
    observed_totals: np.ndarray,
    is_base: np.ndarray,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Fit the log factors with a damped Newton's method, given each parameter's observed total."""
    base_indices = np.flatnonzero(is_base)
    model_ids = np.cumsum(is_base) - 1
    ridge = np.where(is_base, 0.0, penalty)
    noise_floor = SUMMATION_TOLERANCE * observed_totals[base_indices]
    accepted = initial_guess
    step = np.zeros_like(initial_guess)
    best_cost = np.full(len(base_indices), np.inf)
    for _ in range(MAX_ITERATIONS):
        log_factors = accepted + step
        hessian = _compute_hessian(encoded_cells, log_factors)
        fitted_totals = hessian.diagonal(len(log_factors))
        cost = fitted_totals[base_indices] + np.add.reduceat(
            log_factors * (ridge * log_factors / 2 - observed_totals), base_indices
        )
        gradient = observed_totals - fitted_totals - ridge * log_factors
        newton_step = _solve_conjugate_gradient(
            hessian, fitted_totals + ridge, gradient
        )
        step_norm = np.maximum.reduceat(np.abs(newton_step), base_indices)[model_ids]
        if np.all(
            (step_norm <= tolerance) | (np.abs(gradient) <= noise_floor[model_ids])
        ):
            return log_factors + newton_step
        # Backtrack: halve the step for any model whose cost increased by more than rounding error.
        improved = cost <= best_cost + 100 * noise_floor
        best_cost = np.where(improved, cost, best_cost)
        accepted = np.where(improved[model_ids], log_factors, accepted)
        step = np.where(
            improved[model_ids],
            newton_step / np.maximum(step_norm / MAX_LOG_STEP, 1),
            step / 2,
        )
    raise RuntimeError(f"the factors did not settle in {MAX_ITERATIONS} passes")


def _solve_conjugate_gradient(
    hessian: _SparseHessian, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve the Newton system by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * len(rhs)):
        hessian_product = diagonal * direction + hessian.off_diagonal_times(direction)
        if (
            error <= SUMMATION_TOLERANCE**2 * initial_error
            or direction @ hessian_product <= 0
        ):
            break
        step_size = error / (direction @ hessian_product)
        solution = solution + step_size * direction
        residual = residual - step_size * hessian_product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _compute_hessian(
    encoded_cells: DataFrame, log_factors: np.ndarray
) -> _SparseHessian:
    slot_columns = encoded_cells.columns[1:]
    pairs = [
        f"{first}, {second}"
        for first, second in combinations_with_replacement(slot_columns, 2)
    ]
    linear_predictor = f"aggregate(array({', '.join(slot_columns)}), 0D, (total, slot) -> total + {_array_literal(log_factors)}[slot])"
    entries = (
        encoded_cells.selectExpr(
            *slot_columns, *aliased_sql(fitted=f"_exposure * exp({linear_predictor})")
        )
        .selectExpr(
            "fitted", f"stack({len(pairs)}, {', '.join(pairs)}) AS (first, second)"
        )
        .groupBy("first", "second")
        .agg(*aliased_columns(fitted="sum(fitted)"))
        .toArrow()
    )
    return _SparseHessian(*(column.to_numpy() for column in entries.columns))
