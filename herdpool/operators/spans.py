"""Sessionize events into spans that late-arriving events can extend and merge.

A span has key columns, the ``start`` and ``end`` timestamps of its first and last event, and optional totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from herdpool.functions.times import micros_between, time_bucket


def events_to_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each event to a zero-length span."""
    return events.select(
        *keys, col(time_col).alias("start"), col(time_col).alias("end"), *sum_cols
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_micros: int
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap_micros`` apart, summing their totals.

    Spans starting in the same time bucket of that width always merge. They are pre-aggregated before the shuffle,
    so the rows to sort per key are bounded by the number of buckets, regardless of the event count.
    """
    sum_cols = [name for name in spans.columns if name not in (*keys, "start", "end")]
    aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    window = Window.partitionBy(*keys).orderBy("start")
    max_preceding_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, time_bucket("start", max_gap_micros).alias("slot"))
        .agg(*aggs)
        .withColumn(
            "after_gap", micros_between(max_preceding_end, "start") > max_gap_micros
        )
        .withColumn("span_no", count_if("after_gap").over(window))
        .groupBy(*keys, "span_no")
        .agg(*aggs)
        .drop("span_no")
    )
