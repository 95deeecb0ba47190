"""Classifier that predicts whether a feeder visit is valid, trained on reviewer labels.

Visit quality depends on thresholds: short duration, low airflow or low exhaled gas readings. Each measure is
therefore binned at its own percentiles, regardless of unit, and a logistic regression learns one weight per bin.
Visits in the same bins are aggregated into counts before fitting, which bounds the size of the training table
regardless of the number of labels.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, get, isnull, lit, when

from herdpool.functions.planning import typed_literal
from herdpool.models import folds
from herdpool.operators.measurements import select_distinct_rows
from herdpool.operators.skew import hash_sample
from herdpool.session import run_concurrently
from herdpool.storage.scratch import materialize
from herdpool.template import FEEDER_SHEET

MEASURES = ("duration_s", "airflow", "co2", "ch4")
EDGE_SAMPLE_ROWS = 100_000

# Percentiles used as bin edges. Faulty visits are a minority at the low end of a measure, so bins are finer there.
_EDGE_PERCENTILES = (1, 2, 4, 6, 8, 10, 13, 16, 20, 25, 35, 50, 75, 99)
_SATURATED_LOG_ODDS = 20.0

# Ascending bin edges per measure. There is one bin for nulls, one below each edge and one from the last edge up.
BinEdges = Mapping[str, Sequence[float]]


def score_visits(
    gas: DataFrame, edge_sample_rows: int = EDGE_SAMPLE_ROWS
) -> tuple[DataFrame, dict]:
    """Return the feeder visits with an out-of-fold ``p_ok``, and the model fitted on all labels.

    Bin edges are estimated from at most ``edge_sample_rows`` visits; weights are fitted on every labelled visit.
    """
    edges = _fit_bin_edges(gas, edge_sample_rows)
    visits = _bin_measures(gas, edges)
    label_counts = materialize(
        visits.dropna(subset="reviewer_ok")
        .groupBy("fold", *MEASURES, col("reviewer_ok").cast("double").alias("label"))
        .count()
        .orderBy("fold", *MEASURES, "label")
    )
    training = _one_hot_encode(label_counts, edges)
    fold_sizes = dict(label_counts.groupBy("fold").sum("count").collect())

    def fit_excluding_fold(fold: int) -> folds.Weights:
        n_labels = sum(fold_sizes.values()) - fold_sizes.get(fold, 0)
        if not n_labels:
            return [0.0] * (1 + sum(_count_bins(edges)))
        return _fit_logistic_regression(training.filter(col("fold") != fold), n_labels)

    models = run_concurrently(
        gas.sparkSession, fit_excluding_fold, range(folds.N_FOLDS + 1)
    )
    scored = visits.select(
        "row_id",
        "fold",
        "reviewer_ok",
        _predict_probability(folds.out_of_fold_weights(models), edges),
    )
    return scored, {"edges": edges, "weights": models[folds.ALL_STUDIES]}


def apply_visit_model(gas: DataFrame, model: dict) -> DataFrame:
    """Score each feeder visit with a saved model, returning ``row_id`` and ``p_ok``. Supports streaming input."""
    edges = model["edges"]
    return _bin_measures(gas, edges).select(
        "row_id",
        _predict_probability(typed_literal(model["weights"], "array<double>"), edges),
    )


def _fit_bin_edges(gas: DataFrame, sample_rows: int) -> BinEdges:
    measures = gas.filter(col("sheet") == FEEDER_SHEET).select(*MEASURES, "measured_at")
    sample = hash_sample(measures, sample_rows, measures.columns).toArrow()

    def compute_edges(values: np.ndarray) -> list[float]:
        percentiles = (
            np.percentile(values, _EDGE_PERCENTILES, method="higher")
            if len(values)
            else []
        )
        return np.unique(percentiles).tolist()

    return {
        name: compute_edges(sample[name].drop_null().to_numpy()) for name in MEASURES
    }


def _count_bins(edges: BinEdges) -> list[int]:
    return [len(edges[name]) + 2 for name in MEASURES]


def _bin_measures(gas: DataFrame, edges: BinEdges) -> DataFrame:
    def assign_bin(name: str) -> Column:
        bin_index = sum(
            ((col(name) >= edge).cast("int") for edge in edges[name]), lit(1)
        )
        return when(isnull(name), 0).otherwise(bin_index).alias(name)

    visits = gas.filter(col("sheet") == FEEDER_SHEET)
    return select_distinct_rows(
        visits, folds.study_fold(), "reviewer_ok", *map(assign_bin, MEASURES)
    )


def _one_hot_encode(df: DataFrame, edges: BinEdges) -> DataFrame:
    for name, n_bins in zip(MEASURES, _count_bins(edges)):
        df = df.withMetadata(name, {"ml_attr": {"type": "nominal", "num_vals": n_bins}})
    encoded_cols = [f"{name}_band" for name in MEASURES]
    encoder = OneHotEncoder(
        inputCols=list(MEASURES), outputCols=encoded_cols, dropLast=False
    ).fit(df)
    return VectorAssembler(inputCols=encoded_cols, outputCol="features").transform(
        encoder.transform(df)
    )


def _fit_logistic_regression(training: DataFrame, n_labels: int) -> folds.Weights:
    model = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / n_labels,
        standardization=False,
        tol=1e-4,
    ).fit(training)
    # Training data with a single class gives an infinite intercept.
    is_single_class = math.isinf(model.intercept)
    intercept = (
        math.copysign(_SATURATED_LOG_ODDS, model.intercept)
        if is_single_class
        else model.intercept
    )
    return folds.round_weights([intercept, *model.coefficients.toArray()])


def _predict_probability(weights: Column, edges: BinEdges) -> Column:
    offsets = itertools.accumulate(_count_bins(edges), initial=1)
    log_odds = sum(
        (get(weights, col(name) + offset) for name, offset in zip(MEASURES, offsets)),
        get(weights, 0),
    )
    return (1 / (1 + exp(-log_odds))).alias("p_ok")
