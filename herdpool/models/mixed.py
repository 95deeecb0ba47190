"""Pooled regression of methane on intake, with a random intercept per study.

Under a random intercept, studies of the same size have equal weight. Spark therefore aggregates the animals to sums
of squares and cross-products per study size, and the likelihood is maximised over those. ``N`` animals give
at most about ``sqrt(2N)`` distinct sizes.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop, expr, var_pop

from herdpool.operators.measurements import aggregate_methane_and_intake

TERMS = ("intercept", "slope", "study_variance", "residual_variance")

# Grid search spacing for the ratio of study variance to residual variance. The best ratio is then refined.
_RATIO_STEP_DECADES = 0.1


class _Moments(NamedTuple):
    """Cross-products of (1, x, y): between studies (of study means, summed per study size) and pooled within them."""

    sizes: np.ndarray
    n_studies: np.ndarray
    between: np.ndarray
    within: np.ndarray


class _Fit(NamedTuple):
    deviance: float
    gradient: float
    coefficients: np.ndarray
    residual_variance: float


def fit_methane_equation(gas: DataFrame, intake: DataFrame) -> dict:
    """Regress per-animal mean methane on mean intake. See :func:`fit_random_intercepts`."""
    return fit_random_intercepts(
        aggregate_methane_and_intake(gas, intake), x="dmi_mean", y="ch4_mean"
    )


def fit_random_intercepts(animals: DataFrame, x: str, y: str) -> dict:
    """Fit ``y = intercept + slope * x + study effect + error`` by restricted maximum likelihood.

    Returns the four ``TERMS`` (all None if they are not identifiable), plus ``n_animals`` and ``n_studies``.
    """
    moments = _compute_moments(animals, x, y)
    ratio = _optimise_variance_ratio(moments)
    estimates = [None] * len(TERMS)
    if ratio is not None:
        fit = _fit_gls(moments, ratio)
        estimates = map(
            float,
            [*fit.coefficients, ratio * fit.residual_variance, fit.residual_variance],
        )
    counts = {
        "n_animals": int(moments.sizes @ moments.n_studies),
        "n_studies": int(moments.n_studies.sum()),
    }
    return dict(zip(TERMS, estimates)) | counts


def _compute_moments(animals: DataFrame, x: str, y: str) -> _Moments:
    study_stats = animals.groupBy("study_seq").agg(
        count("*").alias("n"),
        avg(x).alias("x"),
        avg(y).alias("y"),
        var_pop(x).alias("xx"),
        covar_pop(x, y).alias("xy"),
        var_pop(y).alias("yy"),
    )
    terms = ["1", "x", "y", "x * x", "x * y", "y * y", "n * xx", "n * xy", "n * yy"]
    sums_by_size = study_stats.groupBy("n").agg(
        *(expr(f"sum({term})") for term in terms)
    )
    sums = np.array(sorted(sums_by_size.collect()), dtype=float).reshape(
        -1, 1 + len(terms)
    )
    within = np.zeros((3, 3))
    within[1:, 1:] = sums.sum(axis=0)[[[7, 8], [8, 9]]]
    return _Moments(
        sums[:, 0], sums[:, 1], sums[:, [[1, 2, 3], [2, 4, 5], [3, 5, 6]]], within
    )


def _fit_gls(moments: _Moments, ratio: float) -> _Fit:
    """Fit generalised least squares at a fixed variance ratio and compute the profiled REML deviance."""
    weights = moments.sizes / (1 + moments.sizes * ratio)
    gram = moments.within + np.tensordot(weights, moments.between, 1)
    gram_derivative = -np.tensordot(weights**2, moments.between, 1)
    design_gram = gram[:2, :2]
    coefficients = np.linalg.solve(design_gram, gram[:2, 2])
    residual_coefs = np.append(-coefficients, 1.0)
    rss = residual_coefs @ gram @ residual_coefs
    dof = moments.sizes @ moments.n_studies - 2
    deviance = (
        dof * np.log(rss)
        + moments.n_studies @ np.log1p(moments.sizes * ratio)
        + np.linalg.slogdet(design_gram)[1]
    )
    gradient = (
        dof * (residual_coefs @ gram_derivative @ residual_coefs) / rss
        + moments.n_studies @ weights
        + np.trace(np.linalg.solve(design_gram, gram_derivative[:2, :2]))
    )
    return _Fit(deviance, gradient, coefficients, rss / dof)


def _build_ratio_grid(moments: _Moments, max_variance: float) -> np.ndarray:
    """Build a grid from 0 to well past the ratio the within-study residuals allow, unless they are rounding noise."""
    (xx, xy), (_, yy) = moments.within[1:, 1:]
    within_rss = yy - xy**2 / xx if xx else yy
    decades = np.log10(max_variance / within_rss) + 1 if within_rss > 1e-13 * yy else 0
    return np.concatenate(
        [[0.0], 10 ** np.arange(-8, max(8, decades), _RATIO_STEP_DECADES)]
    )


def _optimise_variance_ratio(moments: _Moments) -> float | None:
    n_animals = moments.sizes @ moments.n_studies
    n_studies = moments.n_studies.sum()
    if n_animals < 4 or not 1 < n_studies < n_animals:
        return None
    gram = moments.within + np.tensordot(moments.sizes, moments.between, 1)
    if np.linalg.det(gram) <= 1e-13 * np.prod(np.diag(gram)):
        return None

    ratios = _build_ratio_grid(moments, gram[2, 2] * n_animals)
    deviances = np.array([_fit_gls(moments, ratio).deviance for ratio in ratios])
    best_index = int(np.argmin(deviances))
    # The likelihood is flat, or keeps increasing as the residual variance approaches zero.
    if not deviances[-1] - deviances[best_index] > 1e-6:
        return None
    low = ratios[max(best_index - 1, 0)]
    high = ratios[best_index + 1]
    for _ in range(60):
        midpoint = (low + high) / 2
        low, high = (
            (midpoint, high)
            if _fit_gls(moments, midpoint).gradient < 0
            else (low, midpoint)
        )
    return low
