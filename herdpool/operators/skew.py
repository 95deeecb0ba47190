"""Joins and cumulative aggregates that stay parallel under key skew.

The operators in this package follow four rules to avoid straggler tasks. Aggregates have fixed-size state, so
partial aggregation reduces hot keys before the shuffle. Many-to-one joins use :func:`lookup_join`. Window
partitions are bounded: one row per calendar day, or one block of :func:`with_preceding_aggregate`. A group is
collected in one task only after :func:`find_large_groups` shows it is small; large groups use a distributed algorithm.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    max_by,
    shiftright,
    sort_array,
    xxhash64,
)

from herdpool.session import settings
from herdpool.storage.scratch import materialize_and_count

# Maximum number of rows per key that an operator collects in a single task.
LARGE_GROUP_THRESHOLD = 100_000
# Target number of rows per task for sorts and aggregations.
TASK_ROWS = 500_000

_ID_BLOCK_BITS = 14


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed for about ``TASK_ROWS`` rows per task, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS))


def spread(rows: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by non-skewed keys using :func:`estimate_task_count` if the estimate ``n_rows`` exceeds ``TASK_ROWS``."""
    return (
        rows.repartition(estimate_task_count(rows.sparkSession, n_rows), *keys)
        if n_rows > TASK_ROWS
        else rows
    )


def scaled_parallelism(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily size scans and shuffles with :func:`estimate_task_count`. Skew join handling still applies."""
    n_tasks = str(estimate_task_count(spark, n_rows))
    overrides = {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, overrides if n_rows > TASK_ROWS else {})


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table that has one or a few rows per key.

    Spark broadcasts the table if it is small enough, and otherwise shuffles and splits the skewed partitions
    of ``rows``. Splitting requires both sides to come directly from a shuffle, which is not the case for a table
    just grouped by the same keys. The redundant hash join key forces a new shuffle on both sides.
    """
    key_hash = F.hash(col(keys[0]).try_cast(rows.schema[keys[0]].dataType))
    joined = rows.withColumn("_hash", key_hash).join(
        table.withColumn("_hash", key_hash), [*keys, "_hash"], how
    )
    return joined.drop("_hash")


def semi_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``table``, preserving column order."""
    return lookup_join(rows, table.select(*keys), keys, "left_semi").to(rows.schema)


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``table``, preserving column order."""
    return lookup_join(rows, table.select(*keys), keys, "left_anti").to(rows.schema)


def get_latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols`` from the row with the highest ``order_by`` per key. Tied rows must be duplicates."""
    return rows.groupBy(*keys).agg(
        *(max_by(name, order_by).alias(name) for name in value_cols)
    )


def hash_sample(rows: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Sample up to ``n_rows`` rows with the lowest key hashes, regardless of partitioning. ``rows`` is read twice.

    A plain top-n would send n rows from every task to one. Prefiltering on the hash leaves a small multiple of n.
    """
    normalized_hash = xxhash64(*keys) / 2.0**64 + 0.5
    is_candidate = normalized_hash <= (2 * n_rows + 100) / max(rows.count(), 1)
    return rows.filter(is_candidate).orderBy(xxhash64(*keys)).limit(n_rows)


def id_block(name: str) -> Column:
    """Bucket a sequential ID column into blocks of 16,384 consecutive values."""
    return shiftright(name, _ID_BLOCK_BITS)


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``name``: the sum, minimum or maximum of ``value`` over the key's preceding rows, or null if there are none.

    ``block`` must be non-decreasing in ``order_by``. Each block is scanned independently, seeded with a carry row
    that aggregates all preceding blocks, so no task sorts all rows of a key. Null keys compare equal.
    """
    rows = rows.withColumns({"_block": block, "_value": value})
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    carry_rows = (
        rows.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(preceding_blocks), "_carry": lit(True)}
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc("_carry"), *order_by)
        .rowsBetween(*frame)
    )
    return (
        rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(preceding_rows))
        .filter(col("_carry").isNull())
        .drop("_block", "_value", "_carry")
    )


def find_large_groups(
    rows: DataFrame, keys: Sequence[str], limit: int = LARGE_GROUP_THRESHOLD
) -> DataFrame | None:
    """Return the keys with more than ``limit`` rows (too many to collect in one task), or None if there are none."""
    large_groups, n_large = materialize_and_count(
        rows.groupBy(*keys).count().filter(col("count") > limit).drop("count")
    )
    return large_groups if n_large else None


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    block: Column,
    large_groups: DataFrame | None,
) -> DataFrame:
    """Compute the exact ``median`` per key, given the result of :func:`find_large_groups`.

    Keys and values must be non-null. ``block`` is a coarse, non-decreasing bucketing of the value with a bounded range.
    """
    middle_values = [
        get("values", expr(f"(size(values) - {offset}) div 2").cast("int"))
        for offset in (0, 1)
    ]
    medians = (
        (rows if large_groups is None else anti_join(rows, large_groups, keys))
        .groupBy(*keys)
        .agg(sort_array(collect_list(value_col)).alias("values"))
        .select(*keys, (sum(middle_values) / 2).alias("median"))
    )
    if large_groups is None:
        return medians
    return medians.unionByName(
        _median_by_histogram(
            semi_join(rows, large_groups, keys), keys, value_col, block
        )
    )


def _median_by_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str, block: Column
) -> DataFrame:
    """Compute medians by locating the middle ranks in a histogram and sorting only those blocks' distinct values."""
    rows = rows.select(*keys, value_col, block.alias("_block"))
    key_window = Window.partitionBy(*keys)
    has_middle_rank = (2 * col("_below") <= col("_n")) & (
        2 * (col("_below") + col("count")) >= col("_n")
    )
    middle_blocks = (
        rows.groupBy(*keys, "_block")
        .count()
        .withColumn("_n", F.sum("count").over(key_window))
        .withColumn(
            "_below", F.sum("count").over(key_window.orderBy("_block")) - col("count")
        )
        .filter(has_middle_rank)
        .drop("count")
    )
    cumulative_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    return (
        lookup_join(rows, middle_blocks, [*keys, "_block"], "inner")
        .groupBy(*keys, "_block", "_n", "_below", value_col)
        .count()
        .withColumn(
            "_below",
            col("_below") + F.sum("count").over(cumulative_window) - col("count"),
        )
        .filter(has_middle_rank)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
