"""Nutrient intake, computed from feed intake and the composition of the diet assigned by the study design."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when

from herdpool.functions.ranges import is_plausible
from herdpool.functions.text import trim_to_null
from herdpool.operators.measurements import ANIMAL_KEY, select_distinct_rows
from herdpool.operators.skew import get_latest_by_key, lookup_join, scaled_parallelism
from herdpool.operators.treatments import with_periods
from herdpool.storage.scratch import materialize
from herdpool.template import NUTRIENT_SHEET

_DIET_KEY = ("study_seq", "diet_code")


def nutrient_intake(
    intake: DataFrame, animals: DataFrame, periods: DataFrame, diets: DataFrame
) -> DataFrame:
    """Compute ``nutrient_kg`` per animal, day and ``nutrient``, omitting days with no diet or diet composition.

    Nutrient names are kept as entered, so different fiber assays stay separate. If a diet has several values for
    one nutrient, the latest plausible value is used.
    """
    is_valid_nutrient = (
        (col("sheet") == NUTRIENT_SHEET)
        & trim_to_null("component").isNotNull()
        & is_plausible("amount")
    )
    with scaled_parallelism(
        intake.sparkSession, max(df.count() for df in (intake, animals, periods, diets))
    ):
        composition = materialize(
            get_latest_by_key(
                diets.filter(is_valid_nutrient),
                [*_DIET_KEY, "component"],
                "row_id",
                ["amount"],
            )
        )
        daily_intake = with_periods(
            materialize(_resolve_daily_intake(intake)), animals, periods
        )
        daily_intake = materialize(
            daily_intake.select(*ANIMAL_KEY, "utc_date", "diet_code", "dmi_kg")
        )
    # Use a shuffle hash join with the much smaller composition table as the build side to avoid a sort.
    return lookup_join(
        daily_intake, composition.hint("shuffle_hash"), _DIET_KEY, "inner"
    ).select(
        *ANIMAL_KEY,
        col("utc_date").alias("record_date"),
        col("component").alias("nutrient"),
        "diet_code",
        "dmi_kg",
        (col("dmi_kg") * col("amount") / 100).alias("nutrient_kg"),
    )


def _resolve_daily_intake(intake: DataFrame) -> DataFrame:
    """Return the latest daily total per animal and day, falling back to the sum of that day's feeder visits."""
    valid_intake = intake.dropna(subset=["animal_id", "record_date"]).filter(
        is_plausible("dmi_kg")
    )
    is_whole_day = col("sheet") == "IntakePerDay"
    latest_daily_total = max_by("dmi_kg", when(col("is_whole_day"), col("row_id")))
    return (
        select_distinct_rows(
            valid_intake,
            *ANIMAL_KEY,
            "record_date",
            "dmi_kg",
            is_whole_day.alias("is_whole_day"),
        )
        .groupBy(*ANIMAL_KEY, col("record_date").alias("utc_date"))
        .agg(coalesce(latest_daily_total, F.sum("dmi_kg")).alias("dmi_kg"))
    )
