"""Assign measurements to treatment periods and estimate treatment effects on methane."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log2,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_samp,
    when,
)

from herdpool.functions.text import folded
from herdpool.functions.times import utc_date
from herdpool.operators.measurements import (
    ANIMAL_KEY,
    select_distinct_rows,
    get_readings,
)
from herdpool.operators.skew import get_latest_by_key, lookup_join
from herdpool.operators.timelines import as_of_join
from herdpool.storage.scratch import materialize

CONTROL = "control"

_GROUP_KEY = ("study_seq", "treatment_group")


def with_periods(rows: DataFrame, animals: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the treatment period in effect for each row's animal and ``utc_date``.

    Adds ``listed`` (null for an unknown animal), ``treatment_group``, ``period_row_id``, ``treatment`` and
    ``diet_code``. An animal listed twice uses its latest entry's group. Overlapping periods are resolved by latest
    start, then latest entry. ``rows`` is read twice, so pass a plain scan and deduplicate afterwards.
    """
    groups = get_latest_by_key(
        animals, ANIMAL_KEY, "row_id", ["treatment_group"]
    ).withColumn("listed", lit(True))
    rows_with_group = lookup_join(rows, groups, ANIMAL_KEY)
    schedule = as_of_join(
        rows_with_group, _build_period_timeline(periods), _GROUP_KEY, "utc_date"
    )
    return lookup_join(rows_with_group, schedule, [*_GROUP_KEY, "utc_date"])


def assign_treatments(
    gas: DataFrame, animals: DataFrame, periods: DataFrame
) -> DataFrame:
    """Assign a period, treatment and diet to each gas measurement. ``outcome`` gives the reason if unassigned."""
    rows = with_periods(
        gas.withColumn("utc_date", utc_date("measured_at")), animals, periods
    )
    outcome = (
        when(col("animal_id").isNull() | col("utc_date").isNull(), "no_key")
        .when(col("listed").isNull(), "unknown_animal")
        .when(col("treatment_group").isNull(), "no_group")
        .when(col("period_row_id").isNull(), "no_period")
        .otherwise("assigned")
    )
    return select_distinct_rows(
        rows, outcome.alias("outcome"), "period_row_id", "treatment", "diet_code"
    )


def treatment_effects(
    gas: DataFrame, animals: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute mean methane per treatment and its ratio to the control of the same study and measurement method."""
    return _summarise_arms(gas, animals, periods, within=("sheet",)).select(
        "study_seq",
        "sheet",
        "treatment",
        col("arm.n").alias("n_animals"),
        col("arm.mean").alias("ch4_mean"),
        sqrt("arm.variance").alias("ch4_sd"),
        (col("arm.mean") / col("control.mean")).alias("ratio_to_control"),
    )


def treatment_meta_analysis(
    gas: DataFrame, animals: DataFrame, periods: DataFrame
) -> DataFrame:
    """Estimate each additive's methane ratio to the control, pooled across studies.

    Log ratios are weighted by inverse variance (fixed effect), and again after adding the DerSimonian-Laird
    estimate of the between-study variance (random effects).
    """

    def compute_log_mean_variance(arm: Column) -> Column:
        return arm["variance"] / (arm["n"] * arm["mean"] ** 2)

    effect = col("effect")
    variance = col("variance")
    effects = (
        _summarise_arms(gas, animals, periods, within=())
        .select(
            "treatment",
            log(col("arm.mean") / col("control.mean")).alias("effect"),
            (
                compute_log_mean_variance(col("arm"))
                + compute_log_mean_variance(col("control"))
            ).alias("variance"),
        )
        .filter((col("treatment") != CONTROL) & (variance > 0))
    )

    weight = 1 / variance
    fixed_effect = F.sum(weight * effect) / F.sum(weight)
    excess_q = (
        F.sum(weight * effect**2)
        - fixed_effect * F.sum(weight * effect)
        - (count("*") - 1)
    )
    tau2 = when(
        count("*") > 1,
        try_divide(excess_q, F.sum(weight) - F.sum(weight**2) / F.sum(weight)),
    )
    pooled = effects.groupBy("treatment").agg(
        fixed_effect.alias("fixed"), greatest(tau2, lit(0.0)).alias("tau2")
    )

    weight = 1 / (variance + col("tau2"))
    return (
        lookup_join(effects, pooled, ["treatment"])
        .groupBy("treatment")
        .agg(
            count("*").alias("n_studies"),
            exp(F.max("fixed")).alias("ratio_fixed"),
            exp(F.sum(weight * effect) / F.sum(weight)).alias("ratio_random"),
            sqrt(1 / F.sum(weight)).alias("se_random"),
        )
    )


def _summarise_arms(
    gas: DataFrame, animals: DataFrame, periods: DataFrame, within: tuple[str, ...]
) -> DataFrame:
    """Compute the count, mean and variance of per-animal means for each treatment ``arm`` and its ``control``."""
    gas_with_date = gas.withColumn("utc_date", utc_date("measured_at"))
    gas_with_period = with_periods(
        gas_with_date, animals, periods.withColumn("treatment", folded("treatment"))
    )
    trial_key = ["study_seq", *within]
    arm_stats = struct(
        count("*").alias("n"),
        avg("ch4").alias("mean"),
        var_samp("ch4").alias("variance"),
    )
    arms = materialize(
        get_readings(gas_with_period.dropna(subset="treatment"), *within, "treatment")
        .groupBy(*trial_key, "treatment", "animal_id")
        .agg(avg("ch4").alias("ch4"))
        .groupBy(*trial_key, "treatment")
        .agg(arm_stats.alias("arm"))
    )
    controls = arms.filter(col("treatment") == CONTROL).select(
        *trial_key, col("arm").alias("control")
    )
    return lookup_join(arms, controls, trial_key)


def _build_period_timeline(periods: DataFrame) -> DataFrame:
    """Return each group's effective period, or nulls, as of each period start and each day after a period ends.

    Periods may overlap arbitrarily, so a range join with these dates could be quadratic. Instead, as in a segment
    tree, each period is covered by a few aligned blocks of 1, 2, 4, ... days. Each block stores its highest-priority
    period, and each date looks up the one block of each size that contains it.
    """
    start = col("first")
    end_exclusive = col("after")
    end_sentinel = 2**22
    period = struct(
        "first", col("row_id").alias("period_row_id"), "treatment", "diet_code"
    )
    max_duration = F.max(end_exclusive - start).over(Window.partitionBy(*_GROUP_KEY))
    spans = (
        periods.withColumn("first", unix_date("period_start"))
        .withColumn("after", coalesce(unix_date("period_end") + 1, lit(end_sentinel)))
        .filter(col("treatment_group").isNotNull() & (start < end_exclusive))
        .groupBy(*_GROUP_KEY, "first", "after")
        .agg(F.max(period).alias("period"))
        .withColumn("top_level", log2(max_duration).cast("int"))
        .withColumn("level", explode(sequence(lit(0), "top_level")))
    )
    first_block = expr("-shiftright(-first, level)")
    last_block = expr("shiftright(after, level) - 1")
    block_key = [*_GROUP_KEY, "level", "block"]
    blocks = (
        spans.filter(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy(*block_key)
        .agg(F.max("period").alias("period"))
    )
    return (
        spans.select(
            *_GROUP_KEY, "level", explode(array(start, end_exclusive)).alias("day")
        )
        .filter(col("day") < end_sentinel)
        .withColumn("block", expr("shiftright(day, level)"))
        # Force a sort-merge join: Spark estimates size from the period files and would broadcast far more than that.
        .join(blocks.hint("merge"), block_key, "left")
        .groupBy(*_GROUP_KEY, date_from_unix_date("day").alias("utc_date"))
        .agg(F.max("period").alias("period"))
        .select(
            *_GROUP_KEY,
            "utc_date",
            "period.period_row_id",
            "period.treatment",
            "period.diet_code"
        )
    )
