"""Estimate a dairy animal's daily feed intake from its milk production and body weight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    median,
)

from herdpool.functions.ranges import null_if_implausible
from herdpool.models import folds
from herdpool.operators.measurements import (
    ANIMAL_KEY,
    get_daily_intakes,
    get_latest_daily_milk,
    get_latest_daily_weights,
)
from herdpool.operators.production import METABOLIC_EXPONENT
from herdpool.storage.scratch import materialize
from herdpool.template import UPPER_LIMITS

_TYPICAL_INTAKE = 20.0
_MIN_INTAKE = 0.1


def impute_intake(production: DataFrame, intake: DataFrame) -> DataFrame:
    """Return observed, out-of-fold predicted and filled intake per milk day, filling gaps with the prediction.

    Intake covers milk energy and maintenance, so the model is linear in the day's milk yield, the animal's mean
    yield, its mean milk fat and protein contents, and its metabolic weight.
    """
    day_key = [*ANIMAL_KEY, "record_date"]
    observed = (
        get_daily_intakes(intake, "record_date")
        .groupBy(*day_key)
        .agg(avg("dmi_kg").alias("dmi_observed"))
    )
    # At most one weighing per animal per day bounds the median's input size. The median is robust to spurious jumps.
    body_weights = (
        get_latest_daily_weights(production)
        .groupBy(*ANIMAL_KEY)
        .agg(median("weight_kg").alias("weight_kg"))
    )
    animal_window = Window.partitionBy(*ANIMAL_KEY)
    features = array(
        "milk_kg",
        avg("milk_kg").over(animal_window),
        *folds.center_with_missing_indicator(
            avg(null_if_implausible("fat_pct")).over(animal_window), 4.0
        ),
        *folds.center_with_missing_indicator(
            avg(null_if_implausible("protein_pct")).over(animal_window), 3.3
        ),
        *folds.center_with_missing_indicator(
            col("weight_kg") ** METABOLIC_EXPONENT, 125.0
        ),
    )
    features_df = materialize(
        get_latest_daily_milk(production)
        .join(observed, day_key, "left")
        .join(body_weights, list(ANIMAL_KEY), "left")
        .select(
            *day_key, folds.study_fold(), "dmi_observed", features.alias("features")
        )
    )
    models = folds.cross_fit_ridge(
        features_df.dropna(subset="dmi_observed"),
        "dmi_observed",
        [_TYPICAL_INTAKE] + [0.0] * 8,
    )
    raw_prediction = folds.linear_prediction(folds.out_of_fold_weights(models))
    predicted = least(
        greatest(raw_prediction, lit(_MIN_INTAKE)), lit(UPPER_LIMITS["dmi_kg"])
    )
    return (
        features_df.withColumns(
            {"imputed": isnull("dmi_observed"), "dmi_predicted": predicted}
        )
        .withColumn("dmi_filled", coalesce("dmi_observed", "dmi_predicted"))
        .drop("features")
    )
