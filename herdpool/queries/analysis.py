"""Queries that analyse the pooled studies."""

from pyspark.sql import DataFrame, SparkSession

from herdpool.models import efficiency, intake, time_of_day
from herdpool.operators import emissions, nutrients, production, treatments, trimming
from herdpool.plans import analysis
from herdpool.sources.breeds import parse_breed_lines
from herdpool.sources.tables import read_pool, read_table, read_tables
from herdpool.storage.scratch import result_folder

_GAS = "gas_measurements"
_INTAKE = "intake_records"
_PRODUCTION = "production_records"


def calibration_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each gas reading using its device's calibration as of the measurement time."""
    return emissions.calibrate_readings(
        *read_tables(spark, data_dir, _GAS, "sheet_rows")
    )


def assign_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each gas measurement with its animal's treatment and diet, or the reason none could be assigned."""
    return treatments.assign_treatments(
        *read_tables(spark, data_dir, _GAS, "animals", "trial_periods")
    )


def daily_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gas readings to daily means per animal and method, with a seven-day rolling mean."""
    return emissions.daily_emissions(read_table(spark, data_dir, _GAS))


def animal_day_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the analysis table of methane, intake, milk and weight per animal and day."""
    tables = read_tables(spark, data_dir, _GAS, _INTAKE, _PRODUCTION)
    return analysis.build_animal_days(*tables, result_folder(spark, output))


def treatment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean methane under each treatment with the control of the same study and method."""
    return treatments.treatment_effects(
        *read_tables(spark, data_dir, _GAS, "animals", "trial_periods")
    )


def treatment_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each additive's effect on methane across all studies that tested it against a control."""
    return treatments.treatment_meta_analysis(
        *read_tables(spark, data_dir, _GAS, "animals", "trial_periods")
    )


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement between feeder sampling and respiration chambers for animals measured with both methods."""
    return emissions.compute_method_agreement(read_table(spark, data_dir, _GAS))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise methane and sampling effort by study and hour of day."""
    return emissions.compute_diurnal_profile(read_table(spark, data_dir, _GAS))


def emission_after_feeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise methane by time since the animal's last feeding."""
    return emissions.compute_emission_after_feeding(
        *read_tables(spark, data_dir, _GAS, _INTAKE)
    )


def emission_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the repeatability of animals' daily methane per study and method."""
    return emissions.emission_repeatability(read_table(spark, data_dir, _GAS))


def emission_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outliers from each animal's readings until none remain, and summarise the rest."""
    return trimming.trim_outliers(read_table(spark, data_dir, _GAS))


def low_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three animals in each study with the lowest methane per kilogram of feed."""
    return emissions.low_emitters(*read_tables(spark, data_dir, _GAS, _INTAKE))


def breed_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare methane across breeds, as measured and relative to the other animals in the same study."""
    gas, animals, breed_lines = read_tables(
        spark, data_dir, _GAS, "animals", "breed_lines"
    )
    return emissions.compute_breed_emissions(
        gas, animals, parse_breed_lines(breed_lines)
    )


def fiber_methane_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress methane yield on dietary fiber across studies, separately for each fiber assay."""
    return emissions.regress_methane_on_fiber(
        *read_tables(spark, data_dir, _GAS, _INTAKE, "diet_entries")
    )


def body_weight_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each animal's daily body weight between its first and last weighing."""
    return production.interpolate_weights(read_table(spark, data_dir, _PRODUCTION))


def daily_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each animal's average daily gain and metabolic body weight."""
    return production.compute_daily_gain(read_table(spark, data_dir, _PRODUCTION))


def milk_component_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each animal's milk, fat, protein and lactose yields by week."""
    return production.compute_milk_component_yields(
        read_table(spark, data_dir, _PRODUCTION)
    )


def digestibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise digestibility across studies by nutrient and measurement method."""
    return production.summarise_digestibility(read_table(spark, data_dir, "sheet_rows"))


def nutrient_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily intake per animal and nutrient."""
    return nutrients.nutrient_intake(
        *read_tables(
            spark, data_dir, _INTAKE, "animals", "trial_periods", "diet_entries"
        )
    )


def feed_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each animal's residual feed intake, controlling for body size, growth, milk yield and study."""
    return efficiency.residual_feed_intake(
        *read_tables(spark, data_dir, _INTAKE, _PRODUCTION)
    )


def time_adjusted_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each animal's methane, adjusted for time-of-day bias in its feeder visits."""
    return time_of_day.estimate_time_adjusted_emissions(
        read_table(spark, data_dir, _GAS)
    )


def methane_mixed_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a pooled mixed model of methane on intake, with a random intercept per study."""
    return analysis.fit_pooled_equation(
        *read_tables(spark, data_dir, _GAS, _INTAKE), result_folder(spark, output)
    )


def methane_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each animal's methane with its study held out of training, and save a model trained on all studies."""
    return analysis.train_methane_model(
        read_pool(spark, data_dir), result_folder(spark, output)
    )["predictions"]


def visit_review_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier of feeder visit validity on manual review labels, score all visits, and save the model."""
    return analysis.train_visit_model(
        read_table(spark, data_dir, _GAS), result_folder(spark, output)
    )


def diet_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the diets of all studies into five types by nutrient content, and save the clusters."""
    return analysis.cluster_diet_types(
        read_table(spark, data_dir, "diet_entries"), result_folder(spark, output)
    )


def intake_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dairy animals' intake from milk yield and body weight, imputing it where it was not measured."""
    return intake.impute_intake(*read_tables(spark, data_dir, _PRODUCTION, _INTAKE))
