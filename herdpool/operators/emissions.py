"""Gas emission analyses. The two measurement methods are analysed separately unless stated otherwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    row_number,
    shiftright,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    xxhash64,
)

from herdpool.functions.cells import parse_text_cell
from herdpool.functions.ranges import null_if_implausible, is_plausible
from herdpool.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    time_bucket,
    utc_date,
    utc_hour,
)
from herdpool.operators.columns import union_parts
from herdpool.operators.measurements import (
    ANIMAL_KEY,
    select_distinct_rows,
    get_feedings,
    aggregate_methane_and_intake,
    get_readings,
)
from herdpool.operators.sheets import current_sheet
from herdpool.operators.skew import (
    exact_median,
    semi_join,
    find_large_groups,
    get_latest_by_key,
    lookup_join,
    estimate_task_count,
)
from herdpool.operators.timelines import as_of_join
from herdpool.operators.vocabulary import resolve_breeds
from herdpool.storage.scratch import materialize
from herdpool.template import (
    CHAMBER_SHEET,
    FEEDER_SHEET,
    FIBER_CODES,
    NUTRIENT_SHEET,
    SETTINGS_SHEETS,
    ColumnType,
)

# Consecutive ids often share a day, so they are bucketed together. Several buckets per task balance the load.
_ID_RUN_BITS, _LOTS_IN_A_TASK = 8, 16


def calibrate_readings(gas: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Multiply each reading by the latest ``ch4_factor`` set for its device on or before the reading date."""
    device_key = ["study_seq", "device_id"]
    settings = (
        current_sheet(sheet_rows, *SETTINGS_SHEETS)
        .withColumns(
            {
                "factor": parse_text_cell(ColumnType.NUMBER, col("setting")),
                "utc_date": col("record_date"),
            }
        )
        .filter((col("parameter") == "ch4_factor") & is_plausible("factor"))
        .dropna(subset=["device_id", "utc_date"])
    )
    calibrations = get_latest_by_key(
        settings, [*device_key, "utc_date"], struct("row_no", "factor"), ["factor"]
    )
    readings = get_readings(gas, "device_id", _measurement_date())
    factors = as_of_join(
        readings,
        calibrations.withColumn("calibrated_on", col("utc_date")),
        device_key,
        "utc_date",
    )
    return lookup_join(readings, factors, [*device_key, "utc_date"]).select(
        "row_id",
        "calibrated_on",
        "factor",
        (col("ch4") * col("factor")).alias("ch4_calibrated"),
    )


def daily_emissions(gas: DataFrame) -> DataFrame:
    """Compute mean methane and carbon dioxide per animal, method and day, plus a 7-day rolling methane mean."""
    week_window = (
        Window.partitionBy(*ANIMAL_KEY, "sheet")
        .orderBy(unix_date("utc_date"))
        .rangeBetween(-6, 0)
    )
    rolling_columns = {
        "ch4_7d": avg("ch4_mean").over(week_window),
        "n_days_7d": count("*").over(week_window).cast("int"),
    }
    return _compute_daily_means(gas, "co2").withColumns(rolling_columns)


def aggregate_animal_days(
    gas: DataFrame, intake: DataFrame, production: DataFrame
) -> DataFrame:
    """Average methane (both methods), intake, milk and weight per animal and day; add methane yield and intensity."""
    sheet = col("sheet")
    record_date = col("record_date").alias("utc_date")
    sources = {
        "ch4": (gas, _measurement_date()),
        "dmi_kg": (intake.filter(sheet == "IntakePerDay"), record_date),
        "milk_kg": (production.filter(sheet == "Milk"), record_date),
        "weight_kg": (production.filter(sheet == "BodyWeight"), record_date),
    }
    measurements = union_parts(
        df.filter(is_plausible(name)).select(
            "row_id",
            *ANIMAL_KEY,
            date_column,
            lit(source_index).alias("source"),
            col(name).alias("value"),
        )
        for source_index, (name, (df, date_column)) in enumerate(sources.items())
    )
    means = (
        avg(when(col("source") == i, col("value"))).alias(name)
        for i, name in enumerate(sources)
    )
    return (
        measurements.filter(col("animal_id").isNotNull() & col("utc_date").isNotNull())
        .distinct()
        .groupBy(*ANIMAL_KEY, "utc_date")
        .agg(*means)
        .withColumn("ch4_yield", col("ch4") / col("dmi_kg"))
        .withColumn("ch4_intensity", col("ch4") / col("milk_kg"))
    )


def compute_method_agreement(gas: DataFrame) -> DataFrame:
    """Compute agreement between feeder and chamber per study, using animals measured with both methods.

    ``concordance`` is Lin's concordance correlation coefficient and requires at least three animals.
    """
    feeder = col("feeder")
    chamber = col("chamber")
    denominator = var_pop(feeder) + var_pop(chamber) + (avg(feeder) - avg(chamber)) ** 2
    concordance = when(
        count("*") >= 3, try_divide(2 * covar_pop(feeder, chamber), denominator)
    )
    return (
        get_readings(gas, "sheet")
        .groupBy(*ANIMAL_KEY)
        .agg(
            avg(when(col("sheet") == FEEDER_SHEET, col("ch4"))).alias("feeder"),
            avg(when(col("sheet") == CHAMBER_SHEET, col("ch4"))).alias("chamber"),
        )
        .dropna()
        .groupBy("study_seq")
        .agg(
            count("*").alias("n_animals"),
            avg(feeder).alias("feeder_mean"),
            avg(chamber).alias("chamber_mean"),
            (avg(feeder) / avg(chamber)).alias("mean_ratio"),
            sqrt(avg((feeder - chamber) ** 2)).alias("rms_difference"),
            concordance.alias("concordance"),
        )
    )


def compute_diurnal_profile(gas: DataFrame) -> DataFrame:
    """Compute reading counts and methane statistics per study, method and UTC hour.

    ``relative_mean`` normalises readings by each animal's mean to control for which animals visit in each hour.
    """
    keys = ["study_seq", "sheet", "utc_hour"]
    animal_window = Window.partitionBy(*ANIMAL_KEY, "sheet")
    readings = materialize(
        get_readings(gas, "sheet", utc_hour("measured_at").alias("utc_hour")).drop(
            "row_id"
        )
    )
    medians = exact_median(
        readings, keys, "ch4", floor("ch4"), find_large_groups(readings, keys)
    )
    hourly_stats = (
        readings.groupBy(*keys, "animal_id")
        .agg(count("*").alias("n"), F.sum("ch4").alias("total"))
        .withColumn(
            "animal_mean",
            F.sum("total").over(animal_window) / F.sum("n").over(animal_window),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_readings"),
            count("*").alias("n_animals"),
            (F.sum(col("total") / col("animal_mean")) / F.sum("n")).alias(
                "relative_mean"
            ),
        )
    )
    reading_share = col("n_readings") / F.sum("n_readings").over(
        Window.partitionBy("study_seq", "sheet")
    )
    return hourly_stats.join(medians, keys).select(
        *keys,
        "n_readings",
        "n_animals",
        reading_share.alias("reading_share"),
        col("median").alias("ch4_median"),
        "relative_mean",
    )


def compute_emission_after_feeding(gas: DataFrame, intake: DataFrame) -> DataFrame:
    """Compute mean methane per study by whole hours (0 to 23) since the animal's last feeding.

    Readings and feedings are unioned into one timeline, partitioned by animal and day. Each feeding is also
    replicated into the next day's partition to cover the 24-hour lookback.
    """
    feedings = get_feedings(intake).select(*ANIMAL_KEY, col("fed_at").alias("at"))
    day = time_bucket("at", MICROS_PER_DAY)
    readings = get_readings(
        semi_join(gas, feedings.select("study_seq").distinct(), ["study_seq"]),
        "measured_at",
    )
    events = (
        readings.select(*ANIMAL_KEY, col("measured_at").alias("at"), "ch4")
        .withColumn("day", day)
        .unionByName(
            feedings.withColumn("day", explode(array(day, day + 1))),
            allowMissingColumns=True,
        )
        .groupBy(*ANIMAL_KEY, "day", "at")
        .agg(
            count("ch4").alias("n"),
            F.sum("ch4").alias("total"),
            bool_or(isnull("ch4")).alias("fed"),
        )
    )
    last_fed_at = F.max(when(col("fed"), col("at"))).over(
        Window.partitionBy(*ANIMAL_KEY, "day").orderBy("at")
    )
    return (
        events.withColumn(
            "hours_since",
            floor(micros_between(last_fed_at, "at") / MICROS_PER_HOUR).cast("int"),
        )
        .filter((col("n") > 0) & (col("hours_since") < 24))
        .groupBy("study_seq", "hours_since")
        .agg(
            F.sum("n").alias("n_readings"),
            count_distinct("animal_id").alias("n_animals"),
            (F.sum("total") / F.sum("n")).alias("ch4_mean"),
        )
    )


def emission_repeatability(gas: DataFrame) -> DataFrame:
    """Estimate the between-animal fraction of the variance in daily methane using one-way ANOVA."""
    n, mean = col("n"), col("mean")
    n_animals, n_days = count("*"), F.sum(n)
    ss_between = when(
        F.min(mean) < F.max(mean), F.sum(n * mean**2) - F.sum(n * mean) ** 2 / n_days
    )
    animal_variance = greatest(
        (col("ms_between") - col("ms_within")) / col("n0"), lit(0.0)
    )
    repeatability = try_divide(animal_variance, animal_variance + col("ms_within"))
    return (
        _compute_daily_means(gas)
        .groupBy(*ANIMAL_KEY, "sheet")
        .agg(
            count("*").alias("n"),
            avg("ch4_mean").alias("mean"),
            var_pop("ch4_mean").alias("variance"),
        )
        .groupBy("study_seq", "sheet")
        .agg(
            n_animals.alias("n_animals"),
            n_days.alias("n_days"),
            try_divide(greatest(ss_between, lit(0.0)), n_animals - 1).alias(
                "ms_between"
            ),
            try_divide(F.sum(n * col("variance")), n_days - n_animals).alias(
                "ms_within"
            ),
            try_divide(n_days - F.sum(n**2) / n_days, n_animals - 1).alias("n0"),
        )
        .withColumn("repeatability", when(col("ms_between").isNotNull(), repeatability))
        .drop("n0")
    )


def low_emitters(
    gas: DataFrame, intake: DataFrame, top_n: int = 3, min_readings: int = 20
) -> DataFrame:
    """Return the ``top_n`` animals per study with the lowest methane per kilogram of feed, pooling both methods."""
    rank_window = Window.partitionBy("study_seq").orderBy(
        F.round("ch4_yield", 6), "animal_id"
    )
    # Spark applies the rank limit in every task before the shuffle, which avoids a full sort of large studies.
    return (
        aggregate_methane_and_intake(gas, intake)
        .filter(col("n_readings") >= min_readings)
        .withColumn("ch4_yield", col("ch4_mean") / col("dmi_mean"))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("study_seq", "rank_no", "animal_id", "n_readings", "ch4_yield")
    )


def compute_breed_emissions(
    gas: DataFrame, animals: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Average per-animal methane by breed, both as measured and relative to the mean of all animals in the study."""
    animal_means = get_readings(gas).groupBy(*ANIMAL_KEY).agg(avg("ch4").alias("ch4"))
    study_means = animal_means.groupBy("study_seq").agg(avg("ch4").alias("study_mean"))
    breeds = resolve_breeds(
        get_latest_by_key(animals, ANIMAL_KEY, "row_id", ["breed"]), vocabulary
    ).dropna(subset="breed_name")
    return (
        animal_means.join(breeds, list(ANIMAL_KEY))
        .groupBy("study_seq", "breed_name")
        .agg(count("*").alias("n"), F.sum("ch4").alias("total"))
        .join(study_means, "study_seq")
        .groupBy("breed_name")
        .agg(
            F.sum("n").alias("n_animals"),
            count("*").alias("n_studies"),
            (F.sum("total") / F.sum("n")).alias("ch4_mean"),
            (F.sum(col("total") / col("study_mean")) / F.sum("n")).alias(
                "relative_mean"
            ),
        )
    )


def regress_methane_on_fiber(
    gas: DataFrame, intake: DataFrame, diets: DataFrame
) -> DataFrame:
    """Regress study-level methane yield on dietary fiber, fitting each assay separately as they are not comparable."""
    is_fiber = (
        (col("sheet") == NUTRIENT_SHEET)
        & col("component").isin(*FIBER_CODES)
        & is_plausible("amount")
    )
    fiber_means = (
        select_distinct_rows(
            diets.filter(is_fiber),
            "study_seq",
            col("component").alias("fiber_code"),
            "amount",
        )
        .groupBy("study_seq", "fiber_code")
        .agg(avg("amount").alias("fiber"))
    )
    can_fit = (count("*") >= 3) & (
        F.max("fiber") - F.min("fiber") > 1e-12 * F.max("fiber")
    )
    return (
        aggregate_methane_and_intake(gas, intake, keys=("study_seq",))
        .withColumn("yield", col("ch4_mean") / col("dmi_mean"))
        .join(fiber_means, "study_seq")
        .groupBy("fiber_code")
        .agg(
            count("*").alias("n_studies"),
            avg("fiber").alias("fiber_mean"),
            avg("yield").alias("yield_mean"),
            when(can_fit, regr_slope("yield", "fiber")).alias("slope"),
            when(can_fit, regr_intercept("yield", "fiber")).alias("intercept"),
        )
    )


def _measurement_date() -> Column:
    return utc_date("measured_at").alias("utc_date")


def _compute_daily_means(gas: DataFrame, *other_gases: str) -> DataFrame:
    """Compute ``n_readings`` and each ``<gas>_mean`` per animal, method and day, partitioned by animal and method.

    The task count scales with the table size. Rows are first bucketed by id, which co-locates duplicates and
    reduces skew from animals with many readings. Only each bucket's partial daily aggregates are shuffled again.
    """
    daily_key = [*ANIMAL_KEY, "sheet", "utc_date"]
    gases = ["ch4", *other_gases]
    n_tasks = estimate_task_count(gas.sparkSession, gas.count())
    bucket = pmod(
        xxhash64(shiftright("row_id", _ID_RUN_BITS)), lit(_LOTS_IN_A_TASK * n_tasks)
    )
    bucketed = gas.withColumn("_lot", bucket).repartition(n_tasks, "_lot")
    sums = (F.sum(null_if_implausible(name)).alias(f"sum_{name}") for name in gases)
    counts = (count(null_if_implausible(name)).alias(f"n_{name}") for name in gases)
    means = (
        try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"{name}_mean")
        for name in gases
    )
    return (
        get_readings(bucketed, "_lot", "sheet", *other_gases, _measurement_date())
        .groupBy("_lot", *daily_key)
        .agg(*sums, *counts)
        .repartition(n_tasks, *ANIMAL_KEY, "sheet")
        .groupBy(*daily_key)
        .agg(F.sum("n_ch4").alias("n_readings"), *means)
    )
