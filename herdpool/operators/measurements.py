"""Validity filters and deduplication for measurements in the pooled tables, shared by all analyses.

Rows may have been loaded twice; those with the same ``row_id`` are duplicates and count once. Animal ids are
reused across studies, so an animal is identified by the composite key of ``study_seq`` and ``animal_id``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from herdpool.functions.ranges import is_plausible
from herdpool.operators.skew import anti_join, semi_join, get_latest_by_key
from herdpool.storage.scratch import materialize, materialize_and_count

ANIMAL_KEY = ("study_seq", "animal_id")
MEASUREMENT_KEY = ("study_seq", "sheet", "animal_id", "measured_at")
# Maximum number of row ids to broadcast. At this size the hash table takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000


def select_distinct_rows(table: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``row_id`` and the given columns, then deduplicate. Only these columns are shuffled."""
    rows = table.select("row_id", *columns)
    # Streaming deduplication keeps every key in state, so use the narrowest key.
    return rows.dropDuplicates(["row_id"]) if rows.isStreaming else rows.distinct()


def without_copies(
    table: DataFrame, broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Remove duplicate rows, keeping all columns.

    Duplicates are detected by id alone. If at most ``broadcast_ids`` ids repeat, only their rows are shuffled.
    """
    duplicate_ids, n_duplicate_ids = materialize_and_count(
        table.groupBy("row_id").count().filter("count > 1").drop("count")
    )
    if not n_duplicate_ids:
        return table
    if n_duplicate_ids > broadcast_ids:
        return table.distinct()
    unique_rows, duplicate_rows = (
        table.join(broadcast(duplicate_ids), "row_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.distinct()).to(table.schema)


def count_distinct_rows(
    table: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column | None],
    with_copies: str | None = None,
) -> DataFrame:
    """Return the exact count of distinct rows per key that meet each named condition (None matches all rows).

    Ids are packed into 64-bit bitmaps. Rows with the same key mostly have consecutive ids, so the shuffle is
    small, and there are never more bitmaps than rows. If set, ``with_copies`` names an extra column holding the
    total row count including duplicates.
    """
    bit_mask = expr("shiftleft(1L, int(row_id & 63))")
    bitmaps = (
        bit_or(bit_mask if cond is None else when(cond, bit_mask)).alias(name)
        for name, cond in conditions.items()
    )
    total_count = [F.sum("_n").alias(with_copies)] if with_copies else []
    return (
        table.groupBy(*keys, shiftright("row_id", 6).alias("_word"))
        .agg(*bitmaps, count("*").alias("_n"))
        .groupBy(*keys)
        .agg(
            *(zeroifnull(F.sum(bit_count(name))).alias(name) for name in conditions),
            *total_count,
        )
    )


def is_reading() -> Column:
    """Check whether a gas row has an animal id, a timestamp and a plausible methane value."""
    return (
        col("animal_id").isNotNull()
        & col("measured_at").isNotNull()
        & is_plausible("ch4")
    )


def is_daily_intake() -> Column:
    """Check whether an intake row is a daily total with an animal id and a plausible value."""
    return (
        (col("sheet") == "IntakePerDay")
        & col("animal_id").isNotNull()
        & is_plausible("dmi_kg")
    )


def get_readings(gas: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct valid readings with the animal key, ``ch4`` and the given columns."""
    return select_distinct_rows(gas.filter(is_reading()), *ANIMAL_KEY, "ch4", *columns)


def get_daily_intakes(intake: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct valid daily intakes with the animal key, ``dmi_kg`` and the given columns."""
    return select_distinct_rows(
        intake.filter(is_daily_intake()), *ANIMAL_KEY, "dmi_kg", *columns
    )


def get_feedings(intake: DataFrame) -> DataFrame:
    """Return distinct feeder visits that have an animal id, a ``fed_at`` timestamp and a plausible ``dmi_kg``."""
    is_timed_visit = (col("sheet") == "IntakeIntraday") & col("fed_at").isNotNull()
    is_valid = is_timed_visit & col("animal_id").isNotNull() & is_plausible("dmi_kg")
    return select_distinct_rows(
        intake.filter(is_valid), *ANIMAL_KEY, "fed_at", "dmi_kg"
    )


def get_latest_daily_weights(production: DataFrame) -> DataFrame:
    """Return the latest plausible ``weight_kg`` for each animal and ``record_date``."""
    return _get_latest_daily_records(production, "BodyWeight", "weight_kg")


def get_latest_daily_milk(production: DataFrame) -> DataFrame:
    """Return the latest plausible ``milk_kg`` and its composition for each animal and ``record_date``."""
    return _get_latest_daily_records(
        production, "Milk", "milk_kg", "fat_pct", "protein_pct", "lactose_pct"
    )


def get_latest_daily_intakes(intake: DataFrame) -> DataFrame:
    """Return the latest plausible daily total ``dmi_kg`` for each animal and ``record_date``."""
    return _get_latest_daily_records(intake, "IntakePerDay", "dmi_kg")


def aggregate_methane_and_intake(
    gas: DataFrame, intake: DataFrame, keys: tuple[str, ...] = ANIMAL_KEY
) -> DataFrame:
    """Compute ``n_readings``, ``ch4_mean`` and ``dmi_mean`` over all dates, per animal (or study) in both inputs."""
    methane_stats = (
        get_readings(gas)
        .groupBy(*keys)
        .agg(count("*").alias("n_readings"), avg("ch4").alias("ch4_mean"))
    )
    intake_means = (
        get_daily_intakes(intake).groupBy(*keys).agg(avg("dmi_kg").alias("dmi_mean"))
    )
    return methane_stats.join(intake_means, list(keys))


def deduplicate_measurements(gas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest full row for each gas measurement and, separately, the rows with an incomplete key.

    Adds ``n_entries``, ``n_rows`` (including duplicates) and ``conflicting`` (whether the entries' gas values differ).
    """

    def has_conflict(name: str) -> Column:
        return count(name).between(1, count("*") - 1) | ~F.min(name).eqNullSafe(
            F.max(name)
        )

    has_key = col("animal_id").isNotNull() & col("measured_at").isNotNull()
    # Duplicate measurements are rare, so detect them by key alone and aggregate only the affected rows.
    duplicate_keys = materialize(
        gas.filter(has_key).groupBy(*MEASUREMENT_KEY).count().filter(col("count") > 1)
    )
    unique_rows = anti_join(
        gas.filter(has_key), duplicate_keys, MEASUREMENT_KEY
    ).withColumns({"n_entries": lit(1), "n_rows": lit(1), "conflicting": lit(False)})
    value_columns = [name for name in gas.columns if name not in MEASUREMENT_KEY]
    deduplicated = (
        semi_join(gas, duplicate_keys, MEASUREMENT_KEY)
        .groupBy(*gas.columns)
        .agg(count("*").alias("n_copies"))
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            max_by(struct(*value_columns), "row_id").alias("entry"),
            count("*").alias("n_entries"),
            F.sum("n_copies").alias("n_rows"),
            (has_conflict("ch4") | has_conflict("co2")).alias("conflicting"),
        )
        .select(*MEASUREMENT_KEY, "entry.*", "n_entries", "n_rows", "conflicting")
    )
    return unique_rows.unionByName(deduplicated), gas.filter(~has_key)


def _get_latest_daily_records(
    records: DataFrame, sheet: str, measure: str, *extra_columns: str
) -> DataFrame:
    has_key = col("animal_id").isNotNull() & col("record_date").isNotNull()
    valid_records = records.filter(
        (col("sheet") == sheet) & has_key & is_plausible(measure)
    )
    return get_latest_by_key(
        valid_records, [*ANIMAL_KEY, "record_date"], "row_id", [measure, *extra_columns]
    )
