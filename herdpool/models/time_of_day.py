"""Estimate each animal's methane emissions, adjusted for time-of-day bias in its feeder visits."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from herdpool.functions.times import utc_hour
from herdpool.operators.measurements import ANIMAL_KEY, get_readings
from herdpool.operators.skew import id_block, lookup_join
from herdpool.storage.scratch import materialize
from herdpool.template import FEEDER_SHEET

_HOURS = 24


def estimate_time_adjusted_emissions(gas: DataFrame) -> DataFrame:
    """Fit an intercept per animal and an effect per UTC hour within each study, and return the intercepts.

    The fit minimises the squared errors plus the squared hour effects. Given the effects, an intercept is just a
    mean, so intercepts can be eliminated: each animal contributes to its study's 24 by 24 normal equations. The
    contributions are summed in an ordinary aggregation and solved exactly, without iterating over the readings.
    """

    def to_hourly_array(field: str) -> Column:
        hours = sequence(lit(0), lit(_HOURS - 1))
        return transform(
            hours,
            lambda hour: zeroifnull(try_element_at("hours", hour)[field]).cast(
                "double"
            ),
        )

    n, mean = col("n_readings"), col("ch4_mean")
    animals = materialize(
        get_readings(
            gas.filter(col("sheet") == FEEDER_SHEET),
            utc_hour("measured_at").alias("hour"),
        )
        .groupBy(*ANIMAL_KEY, "hour")
        .agg(F.count("*").alias("n"), F.sum("ch4").alias("total"))
        .groupBy(*ANIMAL_KEY)
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("ch4_mean"),
            map_from_entries(collect_list(struct("hour", struct("n", "total")))).alias(
                "hours"
            ),
        )
        .select(
            *ANIMAL_KEY,
            n,
            mean,
            to_hourly_array("n").alias("counts"),
            to_hourly_array("total").alias("totals")
        )
    )

    hour_effects = (
        animals.repartition("study_seq", id_block("animal_id"))
        .sortWithinPartitions("study_seq")
        .mapInArrow(
            _build_partial_normal_equations, "study_seq bigint, part array<double>"
        )
        .groupBy("study_seq")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("system"))
        .mapInArrow(_solve_batches, "study_seq bigint, effects array<double>")
    )
    weighted_effects = zip_with(
        "counts", "effects", lambda count, effect: count * effect
    )
    adjusted = (
        mean - aggregate(weighted_effects, lit(0.0), lambda acc, term: acc + term) / n
    )
    return lookup_join(animals, hour_effects, ["study_seq"]).select(
        *ANIMAL_KEY, n, mean, adjusted.alias("ch4_adjusted")
    )


def _build_partial_normal_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial normal equations per study, flattened as the matrix, then the right-hand side."""
    for batch in batches:
        counts, totals = (
            batch[name].flatten().to_numpy().reshape(-1, _HOURS)
            for name in ("counts", "totals")
        )
        proportions = counts / counts.sum(axis=1, keepdims=True)
        centred_totals = totals - proportions * totals.sum(axis=1, keepdims=True)
        contributions = np.concatenate(
            [
                counts[:, :, None] * (np.eye(_HOURS) - proportions[:, None]),
                centred_totals[:, None],
            ],
            axis=1,
        )
        studies, offsets = np.unique(batch["study_seq"].to_numpy(), return_index=True)
        partial_sums = np.add.reduceat(contributions.reshape(len(batch), -1), offsets)
        yield pa.record_batch({"study_seq": studies, "part": list(partial_sums)})


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        systems = batch["system"].flatten().to_numpy().reshape(-1, _HOURS + 1, _HOURS)
        penalised = systems[:, :_HOURS] + np.eye(_HOURS)
        hour_effects = np.linalg.solve(penalised, systems[:, _HOURS, :, None])[:, :, 0]
        yield pa.record_batch(
            {"study_seq": batch["study_seq"], "effects": pa.array(list(hour_effects))}
        )
