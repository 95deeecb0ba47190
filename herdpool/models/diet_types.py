"""Cluster the diets of all studies by protein, fat and starch content."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    get,
    inline,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from herdpool.functions.planning import typed_literal
from herdpool.functions.ranges import in_range
from herdpool.operators.measurements import select_distinct_rows
from herdpool.storage.scratch import materialize
from herdpool.template import NUTRIENT_SHEET

# Clustering features: column name -> (component name, maximum plausible content).
NUTRIENTS = {"cp": ("CP", 40), "ee": ("EE", 15), "starch": ("starch", 80)}

_DIET_KEY_COLUMNS = ("study_seq", "diet_code")
# Maximum fraction of diets that may be closer to another cluster's mean than to their own.
_MISPLACED_FRACTION = 0.02

Centres = list[list[float]]


def cluster_diets(
    diets: DataFrame, k: int = 5, n_runs: int = 8, seed: int = 0, max_passes: int = 300
) -> tuple[DataFrame, dict]:
    """Return each diet with its ``cluster_no`` and ``distance`` to the cluster mean, plus the centres and scaling.

    Uses k-means on standardised nutrient contents. Several k-means++ runs share each pass over the diets, and the
    best is kept. Initial centres are sampled by hashing the diet keys, so unlike in MLlib the result does not
    depend on partitioning, and ``k`` distinct diets always give ``k`` clusters.

    If the centres have not converged after ``max_passes``, the last assignment and its actual means are returned,
    provided that 98 percent of the diets are closest to their own cluster's mean. Otherwise raises RuntimeError.
    """
    nutrients = materialize(_aggregate_diet_nutrients(diets))
    means, stddevs = nutrients.agg(
        *(array(*map(agg_func, NUTRIENTS)) for agg_func in (avg, stddev_pop))
    ).first()
    standardised = (
        (col(name) - mean) / stddev if stddev and stddev > 1e-12 * mean else lit(0.0)
        for name, mean, stddev in zip(NUTRIENTS, means, stddevs)
    )
    points = nutrients.withColumn("point", array(*standardised))
    assignment_centres, centres = _fit_kmeans(points, k, n_runs, seed, max_passes)
    clustered = _assign_clusters(points, assignment_centres, centres).select(
        *nutrients.columns,
        (col("cluster") + 1).alias("cluster_no"),
        sqrt("cost").alias("distance"),
    )
    return clustered, {
        "nutrients": list(NUTRIENTS),
        "means": means,
        "deviations": stddevs,
        "centres": centres,
    }


def _aggregate_diet_nutrients(diets: DataFrame) -> DataFrame:
    def mean_content(name: str) -> Column:
        component, upper_limit = NUTRIENTS[name]
        is_valid = (col("component") == component) & in_range(
            col("amount"), upper_limit
        )
        return avg(when(is_valid, col("amount"))).alias(name)

    components = [component for component, _ in NUTRIENTS.values()]
    entries = diets.filter(
        (col("sheet") == NUTRIENT_SHEET) & col("component").isin(components)
    )
    return (
        select_distinct_rows(entries, *_DIET_KEY_COLUMNS, "component", "amount")
        .groupBy(*_DIET_KEY_COLUMNS)
        .agg(*map(mean_content, NUTRIENTS))
        .dropna()
    )


def _squared_distance(centre: Column) -> Column:
    diffs = zip_with("point", centre, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _assign_clusters(
    points: DataFrame, assignment_centres: Centres, means: Centres
) -> DataFrame:
    """Add ``cluster`` from ``assignment_centres``, then ``cost`` and a ``misplaced`` flag relative to ``means``."""
    costs = transform(typed_literal(means, "array<array<double>>"), _squared_distance)
    assigned_cost = get(costs, col("cluster"))
    return _add_nearest_cluster(points, [assignment_centres]).withColumns(
        {"cost": assigned_cost, "misplaced": array_min(costs) < assigned_cost}
    )


def _add_nearest_cluster(points: DataFrame, run_centres: list[Centres]) -> DataFrame:
    """Return one row per point and run (``start``), with the nearest ``cluster`` and squared distance (``cost``)."""

    def build_candidate(centre: Column, cluster: Column) -> Column:
        return struct(_squared_distance(centre).alias("cost"), cluster.alias("cluster"))

    nearest = array_min(transform("centres", build_candidate))
    exploded_runs = posexplode(
        typed_literal(run_centres, "array<array<array<double>>>")
    ).alias("start", "centres")
    return points.select("*", exploded_runs).select(
        *points.columns, "start", inline(array(nearest))
    )


def _add_seeds(
    points: DataFrame, run_centres: list[Centres], k: int, seed: int
) -> list[Centres]:
    """Extend each run to ``k`` centres, sampling points with probability proportional to their cost."""
    run_centres = [list(centres) for centres in run_centres]
    for centre_index in range(min(map(len, run_centres)), k):
        uniform = (
            shiftrightunsigned(
                xxhash64(lit([seed, centre_index]), "start", *_DIET_KEY_COLUMNS), 12
            )
            + 0.5
        ) / 2**52
        sampling_key = -log(uniform) / coalesce("cost", lit(1.0))
        candidates = _add_nearest_cluster(points, run_centres).filter(
            ~col("cost").eqNullSafe(0.0)
        )
        for run, point in (
            candidates.groupBy("start").agg(min_by("point", sampling_key)).collect()
        ):
            if len(run_centres[run]) < k:
                run_centres[run].append(point)
    return run_centres


def _fit_kmeans(
    points: DataFrame, k: int, n_runs: int, seed: int, max_passes: int
) -> tuple[Centres, Centres]:
    """Iterate Lloyd's algorithm until the lowest-cost run converges.

    Returns the centres used for the last assignment and the resulting cluster means, both ordered by the means.
    """
    mean = array(
        *(F.round(avg(get("point", axis)), 12) for axis in range(len(NUTRIENTS)))
    )
    next_centres = _add_seeds(points, [[]] * n_runs, k, seed)
    k = len(next_centres[0])
    for _ in range(max(max_passes, 1)):
        run_centres = _add_seeds(points, next_centres, k, seed)
        clusters = sorted(
            _add_nearest_cluster(points, run_centres)
            .groupBy("start", "cluster")
            .agg(mean, F.sum("cost"))
            .collect()
        )
        next_centres = [
            [row[2] for row in clusters if row.start == run] for run in range(n_runs)
        ]
        best_run = min(
            range(n_runs),
            key=lambda run: sum(row[3] for row in clusters if row.start == run),
        )
        means = sorted(next_centres[best_run])
        assignment_centres = [
            centre
            for _, centre in sorted(zip(next_centres[best_run], run_centres[best_run]))
        ]
        if len(means) == k and np.allclose(
            means, assignment_centres, rtol=0, atol=1e-8
        ):
            return assignment_centres, means
    misplaced_fraction = _assign_clusters(points, assignment_centres, means).agg(
        avg(col("misplaced").cast("int"))
    )
    if len(means) < k or misplaced_fraction.first()[0] > _MISPLACED_FRACTION:
        raise RuntimeError(
            f"The diet types have not settled after {max_passes} passes."
        )
    return assignment_centres, means
