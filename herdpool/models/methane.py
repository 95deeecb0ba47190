"""Predict an animal's methane emissions from its intake, production, diet and treatment.

Methane is roughly proportional to intake, while diets and additives change the yield per kilogram. The model is
therefore linear in intake and its interactions with nutrient contents and with the fraction of days on each treatment.
The number of treatments is unbounded, so their effects are joined from a table rather than stored in the weights.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from herdpool.functions.planning import typed_literal
from herdpool.functions.ranges import is_plausible
from herdpool.functions.text import folded
from herdpool.models import folds
from herdpool.operators.measurements import (
    ANIMAL_KEY,
    get_daily_intakes,
    select_distinct_rows,
    is_daily_intake,
    get_latest_daily_milk,
    get_readings,
    get_latest_daily_weights,
)
from herdpool.operators.skew import lookup_join
from herdpool.operators.treatments import with_periods
from herdpool.storage.scratch import Workspace, materialize
from herdpool.template import NUTRIENT_SHEET

# Typical contents in percent of dry matter. Each fiber assay is a separate feature.
_TYPICAL_NUTRIENTS = {
    "CP": 16,
    "EE": 4,
    "starch": 20,
    "NDF": 38,
    "aNDF": 38,
    "NDFom": 38,
    "aNDFom": 38,
}
_TYPICAL_YIELD = 20.0
# Ridge penalty equivalent to five extra animals with an intake of 20 kilograms each and no treatment effect.
_EFFECT_PENALTY = 5 * 20.0**2
_EFFECT_ITERATIONS = 4


def predict_methane(pool: Mapping[str, DataFrame]) -> tuple[DataFrame, dict, DataFrame]:
    """Return out-of-fold predictions for animals with readings and intakes, and the model fitted on all of them.

    The model consists of its weights and a table of each ``treatment``'s ``effect`` in grams per kilogram of intake.
    """
    observed = (
        get_readings(pool["gas_measurements"])
        .groupBy(*ANIMAL_KEY)
        .agg(avg("ch4").alias("ch4_observed"))
    )
    animals = materialize(
        build_animal_profiles(pool)
        .join(observed, list(ANIMAL_KEY))
        .select("*", folds.study_fold())
    )
    features_df, feature_names = _with_features(animals)
    models = folds.cross_fit_ridge(
        features_df,
        "ch4_observed",
        prior=[0.0, _TYPICAL_YIELD] + [0.0] * (len(feature_names) - 1),
    )
    effects = _fit_treatment_effects(features_df, models)
    predictions = _with_predictions(
        features_df, folds.out_of_fold_weights(models), effects, ["fold"]
    )
    return (
        predictions.select(
            *ANIMAL_KEY, "fold", "ch4_observed", "dmi_mean", "ch4_predicted"
        ),
        {"terms": ["intercept", *feature_names], "weights": models[folds.ALL_STUDIES]},
        effects.filter(col("fold") == folds.ALL_STUDIES).drop("fold"),
    )


def apply_methane_model(
    animals: DataFrame, model: dict, effects: DataFrame
) -> DataFrame:
    """Add ``ch4_predicted`` to the output of :func:`build_animal_profiles`. Unseen treatments have no effect."""
    features_df, _ = _with_features(animals)
    return _with_predictions(
        features_df, typed_literal(model["weights"], "array<double>"), effects, []
    ).drop("features")


def build_animal_profiles(pool: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate mean intake, milk, weight and nutrients, and days per treatment, for each animal with intakes."""
    periods = pool["trial_periods"].withColumn("treatment", folded("treatment"))
    daily_intakes = (
        pool["intake_records"]
        .filter(is_daily_intake())
        .withColumnRenamed("record_date", "utc_date")
    )
    intake_totals = materialize(
        get_daily_intakes(
            with_periods(daily_intakes, pool["animals"], periods),
            "treatment",
            "diet_code",
        )
        .groupBy(*ANIMAL_KEY, "treatment", "diet_code")
        .agg(count("*").alias("n_days"), F.sum("dmi_kg").alias("eaten"))
    )
    n_days = col("n_days")
    nutrient_means = (
        (F.sum(col(name) * n_days) / F.sum(when(col(name).isNotNull(), n_days))).alias(
            name
        )
        for name in _TYPICAL_NUTRIENTS
    )
    profiles = (
        lookup_join(
            intake_totals,
            _aggregate_diet_nutrients(pool["diet_entries"]),
            ["study_seq", "diet_code"],
        )
        .groupBy(*ANIMAL_KEY)
        .agg(
            F.sum(n_days).alias("n_days"),
            (F.sum("eaten") / F.sum(n_days)).alias("dmi_mean"),
            *nutrient_means,
        )
    )
    treatment_days = (
        intake_totals.dropna(subset="treatment")
        .groupBy(*ANIMAL_KEY, "treatment")
        .agg(F.sum(n_days).alias("n_days"))
    )
    # An animal has one treatment per day, so the map size is bounded by the number of days.
    days_by_treatment = map_from_entries(collect_list(struct("treatment", n_days)))
    production = pool["production_records"]
    summaries = [
        treatment_days.groupBy(*ANIMAL_KEY).agg(days_by_treatment.alias("days_on")),
        get_latest_daily_milk(production)
        .groupBy(*ANIMAL_KEY)
        .agg(avg("milk_kg").alias("milk_kg")),
        get_latest_daily_weights(production)
        .groupBy(*ANIMAL_KEY)
        .agg(avg("weight_kg").alias("weight_kg")),
    ]
    for summary in summaries:
        profiles = profiles.join(summary, list(ANIMAL_KEY), "left")
    return profiles


def _aggregate_diet_nutrients(diets: DataFrame) -> DataFrame:
    is_model_nutrient = (col("sheet") == NUTRIENT_SHEET) & col("component").isin(
        *_TYPICAL_NUTRIENTS
    )
    # Fat needs a tighter limit: a tenfold data entry error would still be under 100 percent.
    is_valid = is_plausible("amount") & (
        (col("component") != "EE") | (col("amount") <= 15)
    )
    means = (
        avg(when(col("component") == name, col("amount"))).alias(name)
        for name in _TYPICAL_NUTRIENTS
    )
    entries = select_distinct_rows(
        diets.filter(is_model_nutrient & is_valid),
        "study_seq",
        "diet_code",
        "component",
        "amount",
    )
    return entries.groupBy("study_seq", "diet_code").agg(*means)


def _with_features(animals: DataFrame) -> tuple[DataFrame, list[str]]:
    intake = col("dmi_mean")
    features = {"intake": intake}
    for name, reference in (("milk_kg", 30), ("weight_kg", 550)):
        features[name], features[f"no {name}"] = folds.center_with_missing_indicator(
            col(name), reference
        )
    for name, reference in _TYPICAL_NUTRIENTS.items():
        features[f"intake x {name}"] = intake * coalesce(
            col(name) - reference, lit(0.0)
        )
    return animals.withColumn("features", array(*features.values())), list(features)


def _compute_exposures(animals: DataFrame, *columns: str) -> DataFrame:
    """Return one row per animal and ``treatment``, with mean intake prorated by days on it as ``eaten``."""
    treatment_days = animals.select("*", explode("days_on").alias("treatment", "days"))
    exposure = col("dmi_mean") * col("days") / col("n_days")
    return treatment_days.select(
        *ANIMAL_KEY, *columns, "treatment", exposure.alias("eaten")
    )


def _fit_treatment_effects(
    features_df: DataFrame, models: Sequence[folds.Weights]
) -> DataFrame:
    """For each held-out ``fold``, fit a ridge ``effect`` per ``treatment`` on the residuals of the other folds.

    In a crossover trial, one residual spans several treatments. Each iteration takes a gradient step on the
    remaining residuals, with a step size small enough to converge for any study design.
    """
    exposure = col("eaten")
    effect = col("effect")
    keys = ["fold", "treatment"]
    other_folds = array_remove(lit(list(range(len(models)))), col("fold"))
    residual = col("ch4_observed") - folds.linear_prediction(
        folds.out_of_fold_weights(models)
    )
    train_df = features_df.withColumn("fold", explode(other_folds)).withColumn(
        "residual", residual
    )
    total_effect = F.sum(exposure * effect).over(
        Window.partitionBy(*ANIMAL_KEY, "fold")
    )
    negative_gradient = F.sum(exposure * col("unexplained")) - _EFFECT_PENALTY * F.max(
        effect
    )
    updated_effect = F.round(
        F.max(effect)
        + negative_gradient / (F.sum(exposure * col("dmi_mean")) + _EFFECT_PENALTY),
        7,
    )
    with Workspace(features_df.sparkSession) as workspace:
        exposures = workspace.keep(
            _compute_exposures(train_df, "fold", "dmi_mean", "residual")
        )
        current = exposures.withColumn("effect", lit(0.0))
        for _ in range(_EFFECT_ITERATIONS):
            residuals_df = current.withColumn(
                "unexplained", col("residual") - total_effect
            )
            effects = workspace.keep(
                residuals_df.groupBy(*keys).agg(updated_effect.alias("effect"))
            )
            current = exposures.join(effects, keys)
        return workspace.result(effects)


def _with_predictions(
    features_df: DataFrame,
    weights: Column,
    effects: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    exposures = _compute_exposures(features_df, *join_keys).join(
        effects, [*join_keys, "treatment"]
    )
    adjustments = exposures.groupBy(*ANIMAL_KEY).agg(
        F.sum(col("eaten") * col("effect")).alias("change")
    )
    predicted = folds.linear_prediction(weights) + zeroifnull("change")
    return (
        features_df.join(adjustments, list(ANIMAL_KEY), "left")
        .withColumn("ch4_predicted", predicted)
        .drop("change")
    )
