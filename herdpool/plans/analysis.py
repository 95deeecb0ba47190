"""Analysis jobs that write tables under ``output`` and save models to ``<output>/model``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from herdpool.functions.planning import typed_literal
from herdpool.models import diet_types, folds, methane, mixed, visits
from herdpool.models.store import save_model
from herdpool.operators import emissions, profiles, recipes
from herdpool.storage.versions import publish_tables


def build_animal_days(
    gas: DataFrame, intake: DataFrame, production: DataFrame, output: str
) -> DataFrame:
    """Publish the analysis table ``animal_days``."""
    return publish_tables(
        {"animal_days": emissions.aggregate_animal_days(gas, intake, production)},
        output,
    )["animal_days"]


def summarise_coverage(gas: DataFrame, output: str) -> DataFrame:
    """Publish ``monthly_sketches`` and estimate coverage over longer periods from the sketches alone."""
    published = publish_tables(
        {"monthly_sketches": profiles.monthly_coverage_sketches(gas)}, output
    )
    return profiles.coverage_from_sketches(published["monthly_sketches"])


def expand_diets(diets: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish each recipe's ``ingredient_shares``, and the ``cyclic_recipes`` that cannot be expanded."""
    shares, cyclic = recipes.expand_recipes(diets)
    return publish_tables(
        {"ingredient_shares": shares, "cyclic_recipes": cyclic}, output
    )


def fit_pooled_equation(gas: DataFrame, intake: DataFrame, output: str) -> DataFrame:
    """Fit and save the mixed model of methane on intake, and return one row per model term."""
    model = mixed.fit_methane_equation(gas, intake)
    save_model(gas.sparkSession, model, f"{output}/model")
    rows = [{**model, "term": term, "estimate": model[term]} for term in mixed.TERMS]
    schema = "array<struct<term: string, estimate: double, n_animals: bigint, n_studies: bigint>>"
    return gas.sparkSession.range(1, numPartitions=1).select(
        inline(typed_literal(rows, schema))
    )


def train_methane_model(
    pool: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Save the model trained on all studies, and publish out-of-fold ``predictions`` and the ``fold_errors``."""
    predictions, model, effects = methane.predict_methane(pool)
    save_model(
        predictions.sparkSession, model, f"{output}/model", treatment_effects=effects
    )
    errors = folds.fold_errors(predictions, "ch4_observed", "ch4_predicted")
    return publish_tables({"predictions": predictions, "fold_errors": errors}, output)


def train_visit_model(gas: DataFrame, output: str) -> DataFrame:
    """Save the model trained on all labelled visits, and return every feeder visit with its out-of-fold score."""
    scored, model = visits.score_visits(gas)
    save_model(gas.sparkSession, model, f"{output}/model")
    return scored


def cluster_diet_types(diets: DataFrame, output: str) -> DataFrame:
    """Save the cluster centroids and scaling parameters, and return every diet with its type."""
    clustered, model = diet_types.cluster_diets(diets)
    save_model(diets.sparkSession, model, f"{output}/model")
    return clustered
