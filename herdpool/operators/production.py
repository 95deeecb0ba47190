"""Growth, milk yield and digestibility analyses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    lower,
    regr_slope,
    sequence,
    stddev_samp,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from herdpool.functions.ranges import null_if_implausible, is_plausible
from herdpool.operators.measurements import (
    ANIMAL_KEY,
    get_latest_daily_milk,
    get_latest_daily_weights,
)
from herdpool.operators.sheets import current_sheet

METABOLIC_EXPONENT = 0.75


def interpolate_weights(production: DataFrame) -> DataFrame:
    """Linearly interpolate a weight for every day from each animal's first weighing to its last."""
    date_window = Window.partitionBy(*ANIMAL_KEY).orderBy("record_date")
    offset, gap_days = col("offset"), col("gap")
    return (
        get_latest_daily_weights(production)
        .withColumn(
            "gap",
            coalesce(
                datediff(lead("record_date").over(date_window), "record_date"), lit(1)
            ),
        )
        .withColumn(
            "change", zeroifnull(lead("weight_kg").over(date_window) - col("weight_kg"))
        )
        .withColumn("offset", explode(sequence(lit(0), gap_days - 1)))
        .select(
            *ANIMAL_KEY,
            date_add("record_date", offset).alias("record_date"),
            (col("weight_kg") + col("change") * offset / gap_days).alias("weight_kg"),
            (offset == 0).alias("weighed"),
        )
    )


def compute_daily_gain(production: DataFrame) -> DataFrame:
    """Compute each animal's daily gain (least-squares slope), mean body weight and metabolic body weight."""
    slope = regr_slope("weight_kg", unix_date("record_date"))
    return (
        get_latest_daily_weights(production)
        .groupBy(*ANIMAL_KEY)
        .agg(
            count("*").alias("n_weighings"),
            F.min("record_date").alias("first_date"),
            F.max("record_date").alias("last_date"),
            avg("weight_kg").alias("weight_mean"),
            (avg("weight_kg") ** METABOLIC_EXPONENT).alias("metabolic_weight"),
            when(F.abs(slope) < 1e-9, 0.0).otherwise(slope).alias("gain_kg_per_day"),
        )
    )


def compute_milk_component_yields(production: DataFrame) -> DataFrame:
    """Compute mean daily milk, fat, protein and lactose yields per animal and week.

    Milk is not sampled every day, so the milk-weighted mean composition of the sampled days is used for the week.
    """
    milk_kg = col("milk_kg")

    def compute_daily_yield(component: str) -> Column:
        pct_column = f"{component}_pct"
        weighted_pct = F.sum(null_if_implausible(pct_column) * milk_kg) / F.sum(
            when(is_plausible(pct_column), milk_kg)
        )
        return (avg(milk_kg) * weighted_pct / 100).alias(f"{component}_kg")

    return (
        get_latest_daily_milk(production)
        .groupBy(*ANIMAL_KEY, trunc("record_date", "week").alias("week_start"))
        .agg(
            count("*").alias("n_days"),
            avg(milk_kg).alias("milk_mean"),
            *map(compute_daily_yield, ("fat", "protein", "lactose")),
        )
    )


def summarise_digestibility(sheet_rows: DataFrame) -> DataFrame:
    """Summarise digestibility by nutrient and method, weighting studies, and animals within a study, equally."""
    keys = ["nutrient", "method_name"]
    return (
        current_sheet(sheet_rows, "Digestibility")
        .filter(is_plausible("digestibility_pct"))
        .dropna(subset=["animal_id", *keys])
        .withColumn("method_name", lower("method_name"))
        .groupBy(*keys, *ANIMAL_KEY)
        .agg(avg("digestibility_pct").alias("pct"))
        .groupBy(*keys, "study_seq")
        .agg(avg("pct").alias("pct"), count("*").alias("n_animals"))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_studies"),
            F.sum("n_animals").alias("n_animals"),
            avg("pct").alias("mean_pct"),
            F.min("pct").alias("min_pct"),
            F.max("pct").alias("max_pct"),
            stddev_samp("pct").alias("sd_pct"),
        )
    )
