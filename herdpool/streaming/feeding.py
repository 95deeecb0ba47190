"""Streaming jobs that sessionize feeder visits into meals and join gas readings to preceding feedings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from herdpool.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    time_bucket,
    utc_date,
    micros_to_seconds,
)
from herdpool.operators.measurements import ANIMAL_KEY, get_feedings, get_readings
from herdpool.operators.skew import LARGE_GROUP_THRESHOLD, semi_join, spread
from herdpool.operators.spans import events_to_spans, merge_spans
from herdpool.streaming.runtime import AVAILABLE_NOW, Trigger, start_merge_stream
from herdpool.streaming.tables import AppendTable, KeyedTable

MEAL_GAP_MICROS = 20 * MICROS_PER_MINUTE
FEED_EFFECT_MICROS = 3 * MICROS_PER_HOUR
PAIR_SALT_BUCKETS = 4

# ``ch4`` is set for readings and ``dmi_kg`` for feedings.
_EVENT_SCHEMA = "row_id bigint, study_seq bigint, animal_id bigint, at timestamp_ltz, ch4 double, dmi_kg double"


def meals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of meals: sessions of an animal's feeder visits that are at most twenty minutes apart."""
    schema = (
        "study_seq bigint, animal_id bigint, meal_start timestamp_ltz, meal_end timestamp_ltz, n_visits bigint, "
        "dmi_kg double"
    )
    return KeyedTable(spark, f"{output}/meals", schema, [*ANIMAL_KEY, "meal_start"])


def start_meal_sessions(
    intake: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Incrementally sessionize feeder visits into :func:`meals_table`.

    Session windows would require a watermark, which drops late visits and withholds each animal's last meal.
    Instead, new visits are merged with the existing meals for the same animals and days.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table = meals_table(batch.sparkSession, output)
        existing_meals = _read_overlapping_meals(batch, table, batch_id)
        visits = events_to_spans(
            batch.withColumn("n_visits", lit(1)),
            ANIMAL_KEY,
            "fed_at",
            ["n_visits", "dmi_kg"],
        )
        spans = existing_meals.withColumnsRenamed(
            {"meal_start": "start", "meal_end": "end"}
        ).unionByName(visits)
        meals = merge_spans(spans, ANIMAL_KEY, MEAL_GAP_MICROS)
        table.replace(
            batch_id,
            existing_meals,
            meals.withColumnsRenamed({"start": "meal_start", "end": "meal_end"}),
        )

    return [start_merge_stream(get_feedings(intake), merge_batch, output, trigger)]


def start_reading_feed_pairs(
    gas: DataFrame,
    intake: DataFrame,
    output: str,
    trigger: Trigger = AVAILABLE_NOW,
    salts: int = PAIR_SALT_BUCKETS,
) -> list[StreamingQuery]:
    """Join each reading to the same animal's feedings in the preceding three hours and append the pairs.

    Any row may still match late data, so all events are retained in a table that each batch is joined against.
    A stream-stream join would keep every replica of a feeding in state, which is read and written row by row.
    """
    readings = get_readings(gas, "measured_at").withColumnRenamed("measured_at", "at")
    feedings = get_feedings(intake).withColumnRenamed("fed_at", "at")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        history_table = AppendTable(batch.sparkSession, f"{output}/seen", _EVENT_SCHEMA)
        n_new, min_micros, max_micros = batch.agg(
            count("*"), unix_micros(F.min("at")), unix_micros(F.max("at"))
        ).first()
        if not n_new:
            return
        time_range = (
            timestamp_micros(lit(bound))
            for bound in (
                min_micros - FEED_EFFECT_MICROS,
                max_micros + FEED_EFFECT_MICROS,
            )
        )
        history = history_table.read(before=batch_id).filter(
            col("at").between(*time_range)
        )
        pairs = _pairs(batch, batch.unionByName(history), salts).union(
            _pairs(history, batch, salts)
        )
        _pairs_table(batch.sparkSession, output).append(batch_id, pairs)
        history_table.append(batch_id, batch)

    return [
        start_merge_stream(
            readings.unionByName(feedings, allowMissingColumns=True),
            merge_batch,
            output,
            trigger,
        )
    ]


def read_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the pairs written so far by :func:`start_reading_feed_pairs`."""
    return _pairs_table(spark, output).read()


def _pairs_table(spark: SparkSession, output: str) -> AppendTable:
    schema = "gas_row_id bigint, intake_row_id bigint, lag_seconds bigint, ch4 double, dmi_kg double"
    return AppendTable(spark, f"{output}/pairs", schema)


def _pairs(readings: DataFrame, feedings: DataFrame, salts: int) -> DataFrame:
    """Range-join readings to feedings, after filtering each input to its event type.

    The join key includes a three-hour time bucket, so a reading is only compared with feedings in the same or the
    previous bucket, and an animal with many readings is distributed across partitions. The readings in each bucket
    are further split across ``salts`` salt values, with the feedings replicated for each.
    """
    join_keys = [*ANIMAL_KEY, "slot", "salt"]
    bucket = time_bucket("at", FEED_EFFECT_MICROS)
    readings, feedings = readings.filter(col("ch4").isNotNull()), feedings.filter(
        col("dmi_kg").isNotNull()
    )
    n_readings = readings.count()
    n_replicas = 2 * salts * feedings.count()
    readings = readings.withColumns(
        {"slot": bucket, "salt": pmod(F.hash("row_id"), lit(salts))}
    )
    readings = readings.select(
        *join_keys,
        col("row_id").alias("gas_row_id"),
        col("at").alias("measured_at"),
        "ch4",
    )
    feedings = feedings.withColumn("slot", explode(array(bucket, bucket + 1)))
    feedings = feedings.withColumn("salt", explode(lit(list(range(salts)))))
    feedings = feedings.select(
        *join_keys,
        col("row_id").alias("intake_row_id"),
        col("at").alias("fed_at"),
        "dmi_kg",
    )
    # If either side is small, let Spark broadcast it.
    if min(n_readings, n_replicas) > LARGE_GROUP_THRESHOLD:
        readings, feedings = (
            spread(df, n_readings + n_replicas, join_keys)
            for df in (readings, feedings.hint("merge"))
        )
    lag = micros_between("fed_at", "measured_at")
    return (
        readings.join(feedings, join_keys)
        .filter(lag.between(0, FEED_EFFECT_MICROS))
        .select(
            "gas_row_id",
            "intake_row_id",
            micros_to_seconds(lag).alias("lag_seconds"),
            "ch4",
            "dmi_kg",
        )
    )


def _read_overlapping_meals(
    visits: DataFrame, table: KeyedTable, batch_id: int
) -> DataFrame:
    """Read the stored meals that, padded by the meal gap, overlap a day on which the same animal has a new visit."""

    def shift_by_gaps(micros: Column, n_gaps: int) -> Column:
        return timestamp_micros(micros.cast("bigint") + n_gaps * MEAL_GAP_MICROS)

    min_micros, max_micros = visits.agg(
        unix_micros(F.min("fed_at")), unix_micros(F.max("fed_at"))
    ).first()
    # A stored meal keeps its start and only ever grows, so it is safe to skip files outside this time range.
    in_range = (col("meal_end") >= shift_by_gaps(lit(min_micros), -1)) & (
        col("meal_start") <= shift_by_gaps(lit(max_micros), 1)
    )
    existing_meals = table.read(
        before=batch_id, matching=visits.select(*ANIMAL_KEY).distinct(), where=in_range
    )
    padded_bounds = shift_by_gaps(unix_micros("meal_start"), -1), shift_by_gaps(
        unix_micros("meal_end"), 1
    )
    meals_by_day = existing_meals.withColumn(
        "day",
        explode(sequence(*(unix_date(utc_date(bound)) for bound in padded_bounds))),
    )
    visit_days = visits.select(
        *ANIMAL_KEY, unix_date(utc_date("fed_at")).alias("day")
    ).distinct()
    return (
        semi_join(meals_by_day, visit_days, [*ANIMAL_KEY, "day"]).drop("day").distinct()
    )
