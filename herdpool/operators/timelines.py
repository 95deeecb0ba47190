"""As-of joins and helpers for comparing consecutive versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last, lit, struct, when

from herdpool.operators.skew import id_block, lookup_join, with_preceding_aggregate


def as_of_join(
    days: DataFrame, changes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the latest change on or before each distinct key and date in ``days``, omitting those without one.

    ``changes`` holds the keys, the date and any value columns, with at most one row per key and date. Both inputs
    have one row per day before sorting, so the work per key is bounded by the number of calendar days.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, date_col)]
    timeline = (
        days.select(*keys, date_col, lit(True).alias("_asked"))
        .dropna()
        .distinct()
        .unionByName(
            changes.select(*keys, date_col, struct(*value_cols).alias("_change")),
            allowMissingColumns=True,
        )
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_change", last("_change", ignorenulls=True).over(window))
        .filter(col("_asked") & col("_change").isNotNull())
        .select(*keys, date_col, "_change.*")
    )


def with_previous_version(
    versions: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Add ``previous_<version_col>``: the key's next lower version number. Versions must be unique per key."""
    return with_preceding_aggregate(
        versions,
        f"previous_{version_col}",
        F.max,
        col(version_col),
        keys,
        [version_col],
        id_block(version_col),
    )


def stack_version_pairs(
    items: DataFrame, pairs: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Stack the items of both versions in each pair under the later version, distinguished by ``is_new``.

    ``pairs`` comes from :func:`with_previous_version`; ``keys`` and ``version_col`` identify an item's version.
    Grouping the result by item compares the versions with a single scan of the items.
    """
    pair_sides = pairs.withColumn("is_new", explode(lit([True, False]))).withColumn(
        "_source",
        when(col("is_new"), col(version_col)).otherwise(col(f"previous_{version_col}")),
    )
    return lookup_join(
        items.withColumnRenamed(version_col, "_source"),
        pair_sides,
        [*keys, "_source"],
        "inner",
    ).drop("_source")
