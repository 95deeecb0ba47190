"""Persist fitted models as portable JSON, alongside any associated tables."""

import json

from pyspark.sql import DataFrame, SparkSession

from herdpool.storage import files
from herdpool.storage.versions import current_path, new_version, write_table

_MODEL_FILE = "model.json"


def save_model(
    spark: SparkSession, model: dict, folder: str, **tables: DataFrame
) -> None:
    """Publish a model as a new version in ``folder``. Its tables can be read with ``read_published``."""
    with new_version(spark, folder) as version_path:
        for name, df in tables.items():
            write_table(df, f"{version_path}/{name}")
        files.create_text(
            spark, f"{version_path}/{_MODEL_FILE}", json.dumps(model, indent=2)
        )


def load_model(spark: SparkSession, folder: str) -> dict:
    """Load the latest model saved in ``folder``."""
    return json.loads(
        files.read_text(spark, f"{current_path(spark, folder)}/{_MODEL_FILE}")
    )
