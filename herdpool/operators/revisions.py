"""Track changes between a study's revisions and determine its verification status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, max_by, min_by, when

from herdpool.operators.sheets import align_rows, mark_failed_rows
from herdpool.operators.skew import lookup_join
from herdpool.operators.timelines import stack_version_pairs, with_previous_version
from herdpool.template import REVISION_TEMPLATE, Template

WEIGHING_KEY = ("study_seq", "animal_id", "record_date")


def build_quality_runs(
    sheet_rows: DataFrame, template: Template = REVISION_TEMPLATE
) -> DataFrame:
    """Return one quality run per study revision, with counts of checked and failed data rows."""
    counts = (
        mark_failed_rows(align_rows(sheet_rows, template), template)
        .groupBy("study_seq", "revision")
        .agg(count("*").alias("n_checked"), count_if("failed").alias("n_failed"))
    )
    return (
        _get_distinct_revisions(sheet_rows)
        .join(counts, ["study_seq", "revision"], "left")
        .fillna(0)
    )


def verification_status(runs: DataFrame) -> DataFrame:
    """Summarise the quality runs per study. A study is ``verified`` only if its latest run has no failures."""
    return (
        runs.groupBy("study_seq")
        .agg(
            count("*").alias("n_runs"),
            F.max("revision").alias("latest_revision"),
            min_by("n_failed", "revision").alias("first_failed"),
            max_by("n_failed", "revision").alias("latest_failed"),
            F.min(when(col("n_failed") == 0, col("revision"))).alias(
                "first_clean_revision"
            ),
        )
        .withColumn("verified", col("latest_failed") == 0)
    )


def count_revision_changes(sheet_rows: DataFrame) -> DataFrame:
    """Count the rows kept, added and removed per sheet in each revision, ignoring row order."""
    pairs = with_previous_version(
        _get_distinct_revisions(sheet_rows), ["study_seq"], "revision"
    ).dropna(subset="previous_revision")
    rows = sheet_rows.select(
        "study_seq", "revision", "sheet", "row_no", "cells"
    ).distinct()
    keys = ["study_seq", "revision", "sheet", "previous_revision"]
    is_data_row = col("row_no") > 1
    is_new = col("is_new")
    n_kept = least("n_new", "n_old")
    return (
        stack_version_pairs(rows, pairs, ["study_seq"], "revision")
        .groupBy(*keys, "cells")
        .agg(
            count_if(is_data_row & is_new).alias("n_new"),
            count_if(is_data_row & ~is_new).alias("n_old"),
        )
        .groupBy(*keys)
        .agg(
            F.sum(n_kept).alias("n_kept"),
            F.sum(col("n_new") - n_kept).alias("n_added"),
            F.sum(col("n_old") - n_kept).alias("n_removed"),
        )
    )


def diff_weights(stored: DataFrame, revised: DataFrame) -> DataFrame:
    """Determine the merge action for each weighing. Both inputs must have one ``weight_kg`` per key.

    A revision is a full snapshot, so weighings missing from it are deleted. Studies without revised rows are untouched.
    """
    old = stored.select(
        *WEIGHING_KEY, col("weight_kg").alias("old_weight_kg"), lit(True).alias("was")
    )
    new = revised.select(
        *WEIGHING_KEY, col("weight_kg").alias("new_weight_kg"), lit(True).alias("stays")
    )
    revised_studies = revised.select("study_seq", lit(True).alias("revised")).distinct()
    is_untouched = col("revised").isNull()
    old_weight = col("old_weight_kg")
    new_weight = col("new_weight_kg")
    action = (
        when(is_untouched, "untouched")
        .when(col("was").isNull(), "inserted")
        .when(col("stays").isNull(), "deleted")
        .when(old_weight.eqNullSafe(new_weight), "unchanged")
        .otherwise("updated")
    )
    return lookup_join(
        old.join(new, list(WEIGHING_KEY), "full"), revised_studies, ["study_seq"]
    ).select(
        *WEIGHING_KEY,
        old_weight,
        when(is_untouched, old_weight).otherwise(new_weight).alias("new_weight_kg"),
        action.alias("merge_action"),
    )


def _get_distinct_revisions(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.select("study_seq", "revision").distinct()
