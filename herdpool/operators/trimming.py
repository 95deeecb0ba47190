"""Iteratively remove outliers from each animal's methane readings until none remain (sigma clipping)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    stddev_samp,
    when,
)

from herdpool.operators.columns import union_parts
from herdpool.operators.measurements import ANIMAL_KEY, is_reading, get_readings
from herdpool.operators.skew import (
    LARGE_GROUP_THRESHOLD,
    anti_join,
    semi_join,
    find_large_groups,
    lookup_join,
)
from herdpool.storage.scratch import materialize, materialize_and_count

_SERIES_KEY = (*ANIMAL_KEY, "sheet")
_RESULT_SCHEMA = (
    "study_seq bigint, animal_id bigint, sheet string, n_readings bigint, n_kept bigint, n_rounds int, "
    "ch4_mean double, ch4_min double, ch4_max double"
)
# Tolerance that keeps values exactly on the limit despite floating-point error.
_TIE_MARGIN = 1 + 1e-12


def trim_outliers(
    gas: DataFrame, n_stddevs: float = 3, large_series: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Summarise the readings per animal and measurement method after iterative outlier trimming.

    Each iteration removes all values more than ``n_stddevs`` (must exceed 1) sample standard deviations from the
    mean of the remaining values. Series of up to ``large_series`` rows are trimmed to convergence within one task.
    Larger series are never collected: each iteration runs as a distributed aggregation.
    """
    if n_stddevs <= 1:
        raise ValueError(
            "Trimming at one standard deviation or less can remove every reading."
        )
    limit = n_stddevs * _TIE_MARGIN
    readings = get_readings(gas, "sheet").drop("row_id")
    large_groups = find_large_groups(
        gas.filter(is_reading()), _SERIES_KEY, large_series
    )
    if large_groups is None:
        return _trim_in_tasks(readings, limit)
    small_group_stats = _trim_in_tasks(
        anti_join(readings, large_groups, _SERIES_KEY), limit
    )
    return small_group_stats.unionByName(
        _trim_by_aggregation(
            semi_join(readings, large_groups, _SERIES_KEY), large_groups, limit
        )
    )


def _trim_in_tasks(readings: DataFrame, limit: float) -> DataFrame:
    series = readings.groupBy(*_SERIES_KEY).agg(collect_list("ch4").alias("values"))
    return series.mapInArrow(partial(_trim_batches, limit=limit), _RESULT_SCHEMA)


def _trim_batches(
    batches: Iterator[pa.RecordBatch], limit: float
) -> Iterator[pa.RecordBatch]:
    """Trim all series in each batch with vectorized operations on segments of one flat array."""
    for batch in batches:
        values = batch["values"].flatten().to_numpy()
        sizes = batch["values"].value_lengths().to_numpy().astype(np.int64)
        offsets = np.cumsum(sizes) - sizes
        is_inlier = np.ones(len(values), bool)
        n_rounds = np.zeros(len(sizes), np.int32)
        while True:
            n_kept = np.add.reduceat(is_inlier, offsets, dtype=np.int64)
            mean = np.add.reduceat(values * is_inlier, offsets) / n_kept
            abs_deviation = np.abs(values - np.repeat(mean, sizes)) * is_inlier
            stddev = np.sqrt(
                np.add.reduceat(abs_deviation**2, offsets) / np.maximum(n_kept - 1, 1)
            )
            is_outlier = abs_deviation > limit * np.repeat(stddev, sizes)
            if not is_outlier.any():
                break
            n_rounds += np.logical_or.reduceat(is_outlier, offsets)
            is_inlier &= ~is_outlier
        yield pa.record_batch(
            {
                **{key: batch[key] for key in _SERIES_KEY},
                "n_readings": sizes,
                "n_kept": n_kept,
                "n_rounds": n_rounds,
                "ch4_mean": mean,
                "ch4_min": np.minimum.reduceat(
                    np.where(is_inlier, values, np.inf), offsets
                ),
                "ch4_max": np.maximum.reduceat(
                    np.where(is_inlier, values, -np.inf), offsets
                ),
            }
        )


def _trim_by_aggregation(
    readings: DataFrame, series: DataFrame, limit: float
) -> DataFrame:
    """Trim with distributed aggregations. Inliers always form a value range, so each iteration only narrows its bounds."""
    readings = materialize(readings)
    bounds = series.withColumns({"low": lit(float("-inf")), "high": lit(float("inf"))})
    inlier_ch4 = when(col("ch4").between(col("low"), col("high")), col("ch4"))
    max_deviation = when(
        F.min(inlier_ch4) < F.max(inlier_ch4), limit * stddev_samp(inlier_ch4)
    )
    has_outliers = (col("ch4_min") < col("low")) | (col("ch4_max") > col("high"))
    converged = []
    while True:
        summary = (
            lookup_join(readings, bounds, _SERIES_KEY, "inner")
            .groupBy(*_SERIES_KEY)
            .agg(
                count("*").alias("n_readings"),
                count(inlier_ch4).alias("n_kept"),
                lit(len(converged)).alias("n_rounds"),
                avg(inlier_ch4).alias("ch4_mean"),
                F.min(inlier_ch4).alias("ch4_min"),
                F.max(inlier_ch4).alias("ch4_max"),
                greatest(F.min(inlier_ch4), avg(inlier_ch4) - max_deviation).alias(
                    "low"
                ),
                least(F.max(inlier_ch4), avg(inlier_ch4) + max_deviation).alias("high"),
            )
        )
        summary, n_unconverged = materialize_and_count(summary, has_outliers)
        converged.append(summary.filter(~has_outliers).drop("low", "high"))
        if not n_unconverged:
            return union_parts(converged)
        bounds = summary.filter(has_outliers).select(*_SERIES_KEY, "low", "high")
