"""Expand diets with nested premixes and pellets into their basic feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from herdpool.functions.ranges import is_plausible
from herdpool.operators.columns import union_parts
from herdpool.operators.measurements import select_distinct_rows
from herdpool.operators.skew import anti_join, lookup_join
from herdpool.storage.scratch import materialize
from herdpool.template import RECIPE_SHEETS

_RECIPE_KEY = ("study_seq", "diet_code")


def expand_recipes(diets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the share of each basic feed per recipe, and the recipes excluded because they reach a cycle.

    Each iteration replaces every nested recipe with its current expansion, doubling the depth covered.
    Paths with the same endpoints are aggregated immediately, so the cost does not grow with the path count.
    """
    is_nested = col("nested")
    frontier = materialize(_get_direct_components(diets))
    feed_paths = [frontier.filter(~is_nested)]
    n_unresolved = None
    while True:
        unresolved = frontier.filter(is_nested).select(*_RECIPE_KEY).distinct()
        n_previous = n_unresolved
        n_unresolved = unresolved.count()
        # Each iteration resolves at least one remaining acyclic recipe, so no progress means the rest reach cycles.
        if n_unresolved in (0, n_previous):
            break
        frontier = materialize(
            _extend_paths(
                frontier.filter(is_nested),
                union_parts([*feed_paths, frontier.filter(is_nested)]),
            )
        )
        feed_paths.append(frontier.filter(~is_nested))

    shares = _sum_paths(
        anti_join(union_parts(feed_paths), unresolved, _RECIPE_KEY)
    ).select(
        *_RECIPE_KEY,
        col("component").alias("ingredient"),
        (100 * col("share")).alias("share_pct"),
        col("depth").alias("max_depth"),
    )
    return shares, unresolved


def _get_direct_components(diets: DataFrame) -> DataFrame:
    has_keys = col("diet_code").isNotNull() & col("component").isNotNull()
    valid_rows = diets.filter(
        col("sheet").isin(*RECIPE_SHEETS) & has_keys & is_plausible("amount")
    )
    recipes = valid_rows.select(
        "study_seq", col("diet_code").alias("component"), lit(True).alias("nested")
    )
    entries = select_distinct_rows(
        valid_rows,
        *_RECIPE_KEY,
        "component",
        (col("amount") / 100).alias("share"),
        lit(1).alias("depth"),
    )
    return _sum_paths(
        lookup_join(entries, recipes.distinct(), ["study_seq", "component"]).fillna(
            {"nested": False}
        )
    )


def _extend_paths(unresolved_paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path that ends in a nested recipe with the known paths starting from that recipe."""
    heads = unresolved_paths.select(
        *_RECIPE_KEY, "share", "depth", col("component").alias("via")
    )
    tails = known_paths.select(
        "study_seq",
        col("diet_code").alias("via"),
        struct("component", "nested", "share", "depth").alias("tail"),
    )
    return _sum_paths(
        lookup_join(heads, tails, ["study_seq", "via"], "inner").select(
            *_RECIPE_KEY,
            "tail.component",
            "tail.nested",
            (col("share") * col("tail.share")).alias("share"),
            (col("depth") + col("tail.depth")).alias("depth"),
        )
    )


def _sum_paths(paths: DataFrame) -> DataFrame:
    by_endpoints = paths.groupBy(*_RECIPE_KEY, "component", "nested")
    return by_endpoints.agg(
        F.sum("share").alias("share"), F.max("depth").alias("depth")
    )
