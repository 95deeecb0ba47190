"""Streaming jobs that monitor measurement devices for data quality issues and reporting gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, count_if, isnull, lead
from pyspark.sql.streaming import StreamingQuery

from herdpool.functions.ranges import null_if_implausible
from herdpool.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    micros_to_seconds,
)
from herdpool.operators.measurements import select_distinct_rows
from herdpool.operators.spans import events_to_spans, merge_spans
from herdpool.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    read_appended,
    start_append_stream,
    start_merge_stream,
)
from herdpool.streaming.tables import KeyedTable
from herdpool.template import FEEDER_SHEET

LATENESS_THRESHOLD_HOURS = 14 * 24
GAP_THRESHOLD_HOURS = 12

_DEVICE_KEY = ("study_seq", "device_id")


def device_daily_stats_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of row counts (total, invalid, unidentified, late) and mean methane per device and UTC day."""
    schema = (
        "study_seq bigint, device_id string, utc_date date, n_rows bigint, n_bad bigint, n_unidentified bigint, "
        "n_late bigint, ch4_mean double"
    )
    return KeyedTable(
        spark, f"{output}/device_days", schema, [*_DEVICE_KEY, "utc_date"]
    )


def start_device_quality(
    gas: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain :func:`device_daily_stats_table` and quarantine rows with a null device ID or timestamp."""
    has_device_and_time = col("device_id").isNotNull() & col("measured_at").isNotNull()
    measurements = select_distinct_rows(
        gas.filter(has_device_and_time),
        *_DEVICE_KEY,
        utc_date("measured_at").alias("utc_date"),
        null_if_implausible("ch4").alias("ch4"),
        isnull("animal_id").alias("unidentified"),
        (
            micros_between("measured_at", "uploaded_at")
            > LATENESS_THRESHOLD_HOURS * MICROS_PER_HOUR
        ).alias("late"),
    )
    daily_stats = measurements.groupBy(*_DEVICE_KEY, "utc_date").agg(
        count("*").alias("n_rows"),
        count_if(isnull("ch4")).alias("n_bad"),
        count_if("unidentified").alias("n_unidentified"),
        count_if("late").alias("n_late"),
        avg("ch4").alias("ch4_mean"),
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        device_daily_stats_table(batch.sparkSession, output).merge(batch_id, batch)

    return [
        start_merge_stream(daily_stats, merge_batch, output, trigger),
        start_append_stream(
            gas.filter(~has_device_and_time), f"{output}/quarantine", trigger
        ),
    ]


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw rows quarantined by :func:`start_device_quality`."""
    return read_appended(spark, f"{output}/quarantine")


def start_device_silence(
    gas: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Track the reporting gaps of each sampling feeder. See :func:`read_reporting_gaps`.

    Each gap is stored with the active span that precedes it. That is enough for a late row to split or remove a
    gap, so individual timestamps are not stored and no deduplication state is needed.
    """
    feeder_events = (
        gas.filter(col("sheet") == FEEDER_SHEET)
        .select(*_DEVICE_KEY, "measured_at")
        .dropna()
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table = _reporting_gaps_table(batch.sparkSession, output)
        existing_gaps = table.read(
            before=batch_id, matching=batch.select(*_DEVICE_KEY).distinct()
        )
        active_spans = existing_gaps.select(
            *_DEVICE_KEY,
            col("active_from").alias("start"),
            col("silent_from").alias("end"),
        )
        spans = active_spans.unionByName(
            events_to_spans(batch, _DEVICE_KEY, "measured_at")
        )
        updated_gaps = merge_spans(
            spans, _DEVICE_KEY, GAP_THRESHOLD_HOURS * MICROS_PER_HOUR
        ).select(
            *_DEVICE_KEY,
            col("start").alias("active_from"),
            col("end").alias("silent_from"),
            lead("start")
            .over(Window.partitionBy(*_DEVICE_KEY).orderBy("start"))
            .alias("silent_until"),
        )
        table.replace(batch_id, existing_gaps, updated_gaps)

    return [start_merge_stream(feeder_events, merge_batch, output, trigger)]


def read_reporting_gaps(spark: SparkSession, output: str) -> DataFrame:
    """Read the gaps of more than twelve hours between consecutive measurements from a feeder."""
    closed_gaps = (
        _reporting_gaps_table(spark, output)
        .read()
        .dropna(subset="silent_until")
        .drop("active_from")
    )
    return closed_gaps.withColumn(
        "silent_seconds",
        micros_to_seconds(micros_between("silent_from", "silent_until")),
    )


def _reporting_gaps_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "study_seq bigint, device_id string, active_from timestamp_ltz, silent_from timestamp_ltz, "
        "silent_until timestamp_ltz"
    )
    return KeyedTable(
        spark, f"{output}/stretches", schema, [*_DEVICE_KEY, "silent_from"]
    )
