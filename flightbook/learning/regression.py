"""L2-regularized linear and logistic regression for training sets of any size.

A fixed penalty shrinks every coefficient toward 0. It fully determines the fit when there is no
training data and matters less as the data grows. Spark aggregates the Hessian and gradient, so only
those sums are collected to the driver. Fitted models are returned as SQL expressions.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from flightbook.functions.sql_text import exprs

_MAX_ITERATIONS = 25
_MAX_STEP_SIZE = 4.0
_CONVERGENCE_TOLERANCE = 1e-3


def _build_design_terms(features: Sequence[str]) -> list[str]:
    return [f"double({feature})" for feature in ("1", *features)]


def _linear_combination(terms: Sequence[str], coefficients: np.ndarray) -> str:
    pairs = zip(coefficients, terms, strict=True)
    return (
        "("
        + " + ".join(f"({coefficient:.17e}D) * {term}" for coefficient, term in pairs)
        + ")"
    )


def _compute_moments(
    df: DataFrame, terms: Sequence[str], weight: str, residual: str
) -> np.ndarray:
    """Return the weighted Gram matrix X'WX, with the residual products X'r as an extra column."""
    product_exprs = [f"sum(term * weight * terms[{i}])" for i in range(len(terms))]
    sums_df = (
        df.selectExpr(f"array({', '.join(terms)})", weight, residual)
        .toDF("terms", "weight", "residual")
        .selectExpr("*", "posexplode(terms) AS (place, term)")
        .groupBy("place")
        .agg(*exprs(*product_exprs, "sum(term * residual)"))
    )
    moments = np.zeros((len(terms), len(terms) + 1))
    for i, *values in sums_df.collect():
        moments[i] = values
    return moments


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str, weight: str, l2_penalty: float
) -> str:
    """Fit a weighted ridge regression and return its prediction as a SQL expression."""
    terms = _build_design_terms(features)
    moments = _compute_moments(df, terms, weight, f"({weight}) * ({label})")
    hessian = moments[:, :-1] + l2_penalty * np.eye(len(terms))
    return _linear_combination(terms, np.linalg.solve(hessian, moments[:, -1]))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    prior_log_odds: str,
    l2_penalty: float,
) -> str:
    """Fit a logistic regression and return its predicted probability as a SQL expression.

    Uses Newton's method, with `prior_log_odds` as a fixed offset.
    """
    terms = _build_design_terms(features)
    coefficients = np.zeros(len(terms))

    def probability_expr() -> str:
        return f"1 / (1 + exp(-({prior_log_odds}) - {_linear_combination(terms, coefficients)}))"

    for _ in range(_MAX_ITERATIONS):
        scored_df = df.selectExpr("*", f"{probability_expr()} AS chance")
        moments = _compute_moments(
            scored_df, terms, "chance * (1 - chance)", f"double({label}) - chance"
        )
        hessian = moments[:, :-1] + l2_penalty * np.eye(len(terms))
        step = np.linalg.solve(hessian, moments[:, -1] - l2_penalty * coefficients)
        step_size = np.abs(step).max()
        coefficients += step / max(step_size / _MAX_STEP_SIZE, 1)
        if step_size < _CONVERGENCE_TOLERANCE:
            break
    return probability_expr()
