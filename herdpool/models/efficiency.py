"""Residual feed intake: the intake not explained by an animal's size, growth, milk yield and study.

Fitting a fixed effect per study is equivalent to centring every value on its study mean. The shared slopes can then
be solved from a single 4 by 4 covariance matrix, regardless of the number of studies.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, get, lit, when

from herdpool.operators.measurements import (
    ANIMAL_KEY,
    get_latest_daily_intakes,
    get_latest_daily_milk,
)
from herdpool.operators.production import compute_daily_gain
from herdpool.operators.skew import lookup_join
from herdpool.storage.scratch import materialize

_REGRESSION_COLUMNS = ("dmi_mean", "milk_mean", "metabolic_weight", "gain_kg_per_day")
# Differences below this are rounding noise.
_TOLERANCE = 1e-9


def residual_feed_intake(intake: DataFrame, production: DataFrame) -> DataFrame:
    """Compute least-squares ``dmi_expected`` and ``residual_intake`` for animals with intake and two or more weighings.

    If the slopes are not identifiable, the minimum-norm solution is used, which gives the same fitted values.
    """
    growth = compute_daily_gain(production).filter(col("n_weighings") > 1)
    mean_milk = (
        get_latest_daily_milk(production)
        .groupBy(*ANIMAL_KEY)
        .agg(avg("milk_kg").alias("milk_mean"))
    )
    mean_intake = (
        get_latest_daily_intakes(intake)
        .groupBy(*ANIMAL_KEY)
        .agg(avg("dmi_kg").alias("dmi_mean"))
    )
    joined = (
        mean_intake.join(growth, list(ANIMAL_KEY))
        .join(mean_milk, list(ANIMAL_KEY), "left")
        .fillna({"milk_mean": 0})
    )
    animals = materialize(joined.select(*ANIMAL_KEY, *_REGRESSION_COLUMNS))

    study_means = animals.groupBy("study_seq").agg(
        array(*map(avg, _REGRESSION_COLUMNS)).alias("means")
    )
    with_means = lookup_join(animals, study_means, ["study_seq"])
    centred = [
        col(name) - get("means", index)
        for index, name in enumerate(_REGRESSION_COLUMNS)
    ]
    covariances = with_means.agg(
        *(coalesce(avg(a * b), lit(0.0)) for a in centred for b in centred)
    ).first()
    slopes = _solve_slopes(np.reshape(covariances, (len(_REGRESSION_COLUMNS), -1)))
    residual = _zero_if_negligible(
        centred[0] - sum(value * slope for value, slope in zip(centred[1:], slopes))
    )
    expected = col("dmi_mean") - residual
    return with_means.select(
        *animals.columns,
        expected.alias("dmi_expected"),
        residual.alias("residual_intake")
    )


def _solve_slopes(covariances: np.ndarray) -> list[float]:
    """Regress the first variable on the others, solving on the correlation scale so that units do not matter."""
    stddevs = np.sqrt(np.diag(covariances)[1:])
    scale = np.where(stddevs > _TOLERANCE, stddevs, np.inf)
    correlations = covariances[1:, 1:] / np.outer(scale, scale)
    return (
        np.linalg.lstsq(correlations, covariances[1:, 0] / scale, rcond=1e-12)[0]
        / scale
    ).tolist()


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _TOLERANCE, 0.0).otherwise(value)
