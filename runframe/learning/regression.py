"""Robust linear regression with hardware-specific coefficients."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from runframe.sources.tables import collect_configuration_rows
from runframe.sources.trials import ALLOWED_VALUES

# Round predictions, since the low-order bits of distributed sums are non-deterministic.
PREDICTION_DECIMALS = 6


def weighted_sum_sql(terms: Sequence[str], weights: Sequence[float]) -> str:
    """Build the SQL for a weighted sum, so a fitted model can be applied as a plain expression."""
    return " + ".join(
        f"{weight}d * ({sql})" for sql, weight in zip(terms, weights, strict=True)
    )


def fit_hardware_regression(
    train_df: DataFrame,
    label: str,
    terms: Sequence[str],
    hardware_cols: Sequence[str],
    *,
    usual_error: float,
    ridge: float,
    n_reweightings: int = 1,
) -> Column:
    """Regress `label` on SQL `terms` and return the prediction column (null if no training rows).

    The intercept and each term's coefficient are a shared value plus an offset for each category in
    `hardware_cols`. The ridge penalty shrinks the offsets, which are zero for unseen categories.
    After the first fit, rows whose absolute residual exceeds `usual_error` are downweighted with
    Huber weights to limit the influence of spikes and loose sensors.

    Each fit takes one pass: pairwise products of the terms are averaged per trial, then summed per
    combination of allowed categories. Trials are therefore weighted equally, regardless of length.
    """
    terms = ["1", *terms]
    categories = [
        (column, value) for column in hardware_cols for value in ALLOWED_VALUES[column]
    ]
    indicators = ["1", *(f"int({column} = '{value}')" for column, value in categories)]
    pairs = combinations_with_replacement([*terms, label], 2)
    products = {f"product_{i}": f"({a}) * ({b})" for i, (a, b) in enumerate(pairs)}
    means = [expr(f"avg(weight * {sql}) as {name}") for name, sql in products.items()]
    sums = expr(f"array({', '.join(f'sum({name})' for name in products)}) as sums")
    weight_sql = "1d"
    for _ in range(1 + n_reweightings):
        weighted = train_df.withColumn("weight", expr(weight_sql))
        setup_sums = (
            weighted.groupBy(*hardware_cols, "trial_id")
            .agg(*means)
            .groupBy(*hardware_cols)
            .agg(sums)
        )
        setups = sorted(
            collect_configuration_rows(setup_sums, "the list of hardware combinations")
        )
        if not setups:
            return lit(None).cast("double")
        gram = sum(_gram_matrix(setup, categories, len(terms)) for setup in setups)
        coefficients = _solve_ridge(gram, ridge).reshape(len(indicators), len(terms))
        prediction_sql = " + ".join(
            f"({weighted_sum_sql(indicators, term_coefficients)}) * ({term})"
            for term, term_coefficients in zip(terms, coefficients.T, strict=True)
        )
        weight_sql = f"{usual_error}d / greatest(abs({label} - ({prediction_sql})), {usual_error}d)"
    return F.round(expr(prediction_sql), PREDICTION_DECIMALS)


def _gram_matrix(
    setup: Row, categories: Sequence[tuple[str, str]], n_terms: int
) -> np.ndarray:
    """Build one hardware setup's Gram matrix over all features, with the label last."""
    products = np.zeros((n_terms + 1, n_terms + 1))
    upper_indices = np.triu_indices_from(products)
    products[upper_indices] = products.T[upper_indices] = setup.sums
    feature_mask = np.repeat(
        [True, *(setup[column] == value for column, value in categories)], n_terms
    )
    term_indices = np.append(np.arange(len(feature_mask)) % n_terms, n_terms)
    mask = np.append(feature_mask, True)
    return products[np.ix_(term_indices, term_indices)] * np.outer(mask, mask)


def _solve_ridge(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Solve ridge regression, penalising on the standardised scale. Feature 0 is the intercept."""
    means = gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    feature_cov = covariance[:-1, :-1]
    feature_label_cov = covariance[:-1, -1]
    variances = np.diag(feature_cov)
    has_variance = variances > 1e-12 * means[:-1] ** 2
    penalty = np.diag(np.where(has_variance, ridge * variances, 1.0))
    slopes = np.linalg.solve(feature_cov + penalty, feature_label_cov) * has_variance
    return np.append(means[-1] - slopes @ means[:-1], slopes)
