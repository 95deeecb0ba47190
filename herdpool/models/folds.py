"""Cross-fitting by study: every row is scored by a model trained with its study held out."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    pmod,
    posexplode,
    sqrt,
    transform,
)

from herdpool.functions.planning import typed_literal

N_FOLDS = 5

# Model lists hold one model per held-out fold, followed at this index by the model fitted on all data.
ALL_STUDIES = N_FOLDS

# The weights of a linear model: its intercept, then one coefficient for each feature.
Weights = list[float]

_RIDGE_PENALTY_ROWS = 50


def study_fold() -> Column:
    """Return the zero-based fold index of the row's study."""
    return pmod("study_seq", lit(N_FOLDS)).cast("int").alias("fold")


def round_weights(weights: Iterable[float]) -> Weights:
    """Round off the trailing digits, which depend on the merge order of partial sums."""
    return [float(f"{round(weight, 9):.7g}") for weight in weights]


def cross_fit_ridge(
    train_df: DataFrame, label_col: str, prior: Weights
) -> list[Weights]:
    """Cross-fit ridge regressions of ``label_col`` on ``features``, using ``prior`` where no training rows remain.

    Least squares needs only the Gram matrix of the variables, which is additive across folds, so a single pass
    over the data fits all models.
    """
    n_variables = len(prior) + 1
    variables = concat(array(lit(1.0)), "features", array(label_col)).alias("variables")
    gram_entries = (
        train_df.select("fold", variables)
        .mapInArrow(_compute_gram_matrices, "fold bigint, products array<double>")
        .select("fold", posexplode("products").alias("position", "product"))
        .groupBy("fold", "position")
        .sum("product")
    )
    fold_grams = np.zeros((N_FOLDS + 1, n_variables, n_variables))
    for fold, position, total in gram_entries.collect():
        fold_grams[fold].flat[position] = total
    train_grams = (
        np.delete(fold_grams, fold, axis=0).sum(axis=0) for fold in range(N_FOLDS + 1)
    )
    return [_solve_ridge(gram) if gram[0, 0] else prior for gram in train_grams]


def out_of_fold_weights(models: Sequence[Weights]) -> Column:
    """Select the weights fitted with the row's fold held out."""
    return get(typed_literal(models, "array<array<double>>"), "fold")


def linear_prediction(weights: Column) -> Column:
    """Apply weights to the row's ``features``."""
    terms = transform("features", lambda value, index: value * get(weights, index + 1))
    return aggregate(terms, get(weights, 0), lambda acc, term: acc + term)


def center_with_missing_indicator(value: Column, reference: float) -> list[Column]:
    """Return two features: the value centred on ``reference`` (0 if null) and a missing-value indicator."""
    return [coalesce(value - reference, lit(0.0)), value.isNull().cast("double")]


def fold_errors(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute ``n_rows``, ``rmse`` and ``bias`` per fold, over the labelled rows."""
    error = col(prediction_col) - col(label_col)
    return predictions.groupBy("fold").agg(
        count(error).alias("n_rows"),
        sqrt(avg(error**2)).alias("rmse"),
        avg(error).alias("bias"),
    )


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fold_grams = defaultdict(float)
    for batch in batches:
        fold_ids = batch["fold"].to_numpy()
        variables = batch["variables"].flatten().to_numpy().reshape(len(batch), -1)
        for fold in np.unique(fold_ids):
            rows = variables[fold_ids == fold]
            fold_grams[int(fold)] += np.einsum("ri,rj->ij", rows, rows).ravel()
    if fold_grams:
        yield pa.record_batch(
            {"fold": list(fold_grams), "products": list(fold_grams.values())}
        )


def _solve_ridge(gram: np.ndarray) -> Weights:
    """Solve for ridge weights. The first feature is unpenalised, so small samples shrink towards a fit on it alone."""
    n_rows = gram[0, 0]
    means = gram[0, 1:] / n_rows
    covariance = gram[1:, 1:] / n_rows - np.outer(means, means)
    non_constant = np.flatnonzero((np.diag(covariance) > 1e-12 * means**2)[:-1])
    feature_cov = covariance[np.ix_(non_constant, non_constant)]
    coefficients = np.zeros(len(means) - 1)
    penalty = np.diag(feature_cov) * (non_constant > 0) * _RIDGE_PENALTY_ROWS / n_rows
    coefficients[non_constant] = np.linalg.solve(
        feature_cov + np.diag(penalty), covariance[non_constant, -1]
    )
    return round_weights([means[-1] - coefficients @ means[:-1], *coefficients])
