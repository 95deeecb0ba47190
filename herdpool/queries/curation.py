"""Queries that validate, clean and profile the pooled tables."""

from pyspark.sql import DataFrame, SparkSession

from herdpool.operators import audits, identity, ingredients, profiles, vocabulary
from herdpool.operators.checklist import get_passing_studies
from herdpool.operators.measurements import MEASUREMENT_KEY, select_distinct_rows
from herdpool.plans import analysis, curation, quality, reports
from herdpool.sources.breeds import parse_breed_lines
from herdpool.sources.tables import (
    POOLED_TABLES,
    read_as_stored,
    read_pool,
    read_table,
    read_tables,
)
from herdpool.storage.scratch import result_folder


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each completed study and report checked and failed row counts per rule."""
    passing_studies = get_passing_studies(
        *read_tables(spark, data_dir, "studies", "checklists")
    )
    return quality.run_quality_control(
        read_pool(spark, data_dir), passing_studies, result_folder(spark, output)
    )["report"]


def contributor_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a quality report workbook for each completed study and read back the entries that need revision."""
    passing_studies = get_passing_studies(
        *read_tables(spark, data_dir, "studies", "checklists")
    )
    output_dir = result_folder(spark, output)
    reports.write_contributor_reports(
        read_pool(spark, data_dir), passing_studies, output_dir
    )
    return reports.read_contributor_reports(spark, output_dir)


def revision_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pooled body weights, merge in the contributors' revisions and return the changes."""
    output_dir = result_folder(spark, output)
    curation.initialise_weight_table(
        read_table(spark, data_dir, "production_records"), output_dir
    )
    return curation.merge_revised_weights(
        read_table(spark, data_dir, "sheet_rows"), output_dir
    )["changes"]


def deduplicate_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate gas measurements, keeping the latest entry for each animal, method and timestamp."""
    results = curation.deduplicate_gas(
        read_table(spark, data_dir, "gas_measurements"), result_folder(spark, output)
    )
    output_columns = [
        *MEASUREMENT_KEY,
        "row_id",
        "ch4",
        "co2",
        "n_entries",
        "n_rows",
        "conflicting",
    ]
    return results["measurements"].select(*output_columns)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measured animals missing from the animals table, and listed animals with no measurements."""
    tables = read_tables(
        spark,
        data_dir,
        "animals",
        "intake_records",
        "production_records",
        "gas_measurements",
    )
    return audits.find_orphan_records(*tables)


def animal_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find animals with conflicting sex, birth date or group, or with measurements dated before birth."""
    tables = read_tables(
        spark,
        data_dir,
        "animals",
        "intake_records",
        "production_records",
        "gas_measurements",
    )
    return audits.find_animal_conflicts(*tables)


def diet_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every diet in an experimental design has a recipe and a nutrient composition."""
    return audits.audit_diet_codes(
        *read_tables(spark, data_dir, "trial_periods", "diet_entries")
    )


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace pooled rows to their workbook and ingest run, flagging duplicate loads and inconsistent lineage."""
    return audits.audit_lineage(
        read_pool(spark, data_dir), read_table(spark, data_dir, "studies")
    )


def data_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each study's listed device files with the source files of its gas measurements."""
    return audits.audit_data_files(
        *read_tables(spark, data_dir, "sheet_rows", "gas_measurements")
    )


def period_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid treatment periods, and overlaps or gaps between periods."""
    return audits.period_conflicts(read_table(spark, data_dir, "trial_periods"))


def diet_proportion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the proportions of every diet, premix and pellet sum to 100 percent."""
    return audits.audit_diet_proportions(read_table(spark, data_dir, "diet_entries"))


def intake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feeder visits by day and reconcile the totals with the study's reported daily intakes."""
    return audits.reconcile_intake(read_table(spark, data_dir, "intake_records"))


def weight_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausible changes between consecutive weight records for the same animal."""
    return audits.find_weight_jumps(read_table(spark, data_dir, "production_records"))


def resolve_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each animal's free-text breed to the vocabulary by name or code."""
    animals, breed_lines = read_tables(spark, data_dir, "animals", "breed_lines")
    return vocabulary.resolve_breeds(
        select_distinct_rows(animals, "breed"), parse_breed_lines(breed_lines)
    )


def breed_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest vocabulary name for each unmatched breed entry."""
    animals, breed_lines = read_tables(spark, data_dir, "animals", "breed_lines")
    return vocabulary.suggest_breeds(animals, parse_breed_lines(breed_lines))


def classify_fiber_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each nutrient value with its fiber family and assay, and flag whether the assay is standard."""
    return vocabulary.classify_fiber_fractions(
        read_table(spark, data_dir, "diet_entries")
    )


def harmonise_ingredient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling, word order and regional variants of each feed name to a canonical name."""
    return ingredients.harmonise_ingredient_names(
        read_table(spark, data_dir, "diet_entries")
    )


def ingredient_expansion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand each diet's nested premixes and pellets into base ingredient proportions."""
    diets = read_table(spark, data_dir, "diet_entries")
    return analysis.expand_diets(diets, result_folder(spark, output))[
        "ingredient_shares"
    ]


def animal_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve animal identities across studies by transitively linking records that share a tag."""
    return identity.link_identities(read_table(spark, data_dir, "animals"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness per study for every pooled table."""
    return profiles.column_profile(
        {name: read_as_stored(spark, data_dir, name) for name in POOLED_TABLES}
    )


def pool_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the pooled emission data by lab, method and year, with subtotals."""
    return profiles.pool_coverage(
        *read_tables(spark, data_dir, "gas_measurements", "studies")
    )


def approx_emission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate methane quantiles for each method, by month and overall."""
    return profiles.emission_quantiles(read_table(spark, data_dir, "gas_measurements"))


def approx_animal_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct animals and animal-days over longer periods."""
    return analysis.summarise_coverage(
        read_table(spark, data_dir, "gas_measurements"), result_folder(spark, output)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of gas measurements for manual review, stratified by study and method."""
    return profiles.review_sample(read_table(spark, data_dir, "gas_measurements"))
