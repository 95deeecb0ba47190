"""Queries for the coordinating team to track submissions and identify studies ready for processing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, lit

from herdpool.operators import checklist, revisions, sheets, submissions
from herdpool.operators.columns import union_parts
from herdpool.plans import copies, curation, ingest, issue, quality, release
from herdpool.sources import workbooks
from herdpool.sources.tables import (
    POOLED_TABLES,
    read_pool,
    read_table,
    read_tables,
    repartition_small_scan,
)
from herdpool.storage.scratch import result_folder
from herdpool.template import WORKBOOK_TEMPLATE

REPORTING_DATE = date(2026, 6, 1)


def issue_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a blank, correctly named workbook for each study on the roster and list the recipients."""
    return issue.issue_workbooks(
        read_table(spark, data_dir, "studies"), result_folder(spark, output)
    )


def parse_workbook_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each workbook's file name into global study number, lab and lab-specific study number."""
    parsed = submissions.parse_workbook_names(read_table(spark, data_dir, "workbooks"))
    return parsed.select("workbook_id", "name_ok", "study_seq", "lab", "study_no")


def audit_workbook_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each study on the roster has exactly one correctly named online workbook, and flag any extras."""
    return submissions.audit_workbook_roster(
        *read_tables(spark, data_dir, "studies", "workbooks")
    )


def official_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the online workbooks, flagging those shared with anyone other than the study's data manager."""
    return submissions.official_submissions(
        *read_tables(spark, data_dir, "workbooks", "studies")
    )


def offline_copy_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find rows in downloaded or emailed copies that are missing from the online workbook."""
    return copies.audit_offline_copies(
        read_table(spark, data_dir, "workbooks"), result_folder(spark, output)
    )["audit"]


def submission_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each lab's progress, from agreed studies to submitted revisions."""
    tables = read_tables(
        spark, data_dir, "studies", "workbooks", "checklists", "sheet_rows"
    )
    return submissions.submission_tracker(*tables)


def checklist_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each study's current checklist into one row per sheet, with its status and notes."""
    return checklist.checklist_long(read_table(spark, data_dir, "checklists"))


def checklist_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each agreed study whether every sheet has a final status, and since when."""
    return _load_checklist_gate(spark, data_dir).select(
        "study_seq", "passed", "n_open", "completed_on"
    )


def deadline_status(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report whether each study was completed within 30 days of receiving its workbook."""
    return checklist.deadline_status(
        *read_tables(spark, data_dir, "studies", "checklists"), as_of
    )


def audit_completion_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag studies completed ahead of an earlier study in the lab's agreed order."""
    return checklist.audit_completion_order(_load_checklist_gate(spark, data_dir))


def checklist_data_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty sheets marked ``Completed`` and non-empty sheets marked ``Not relevant``."""
    return checklist.find_checklist_data_mismatches(
        read_table(spark, data_dir, "checklists"), read_pool(spark, data_dir)
    )


def admit_gated_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the admitted and held rows of each pooled table, and count both by study."""
    gate_inputs = read_tables(spark, data_dir, "studies", "checklists")
    results = curation.gate_pool(
        read_pool(spark, data_dir), *gate_inputs, result_folder(spark, output)
    )
    statuses = ("admitted", "held")
    combined = union_parts(
        results[f"{status}/{name}"].select(
            lit(name).alias("table_name"), "study_seq", lit(status).alias("side")
        )
        for name in POOLED_TABLES
        for status in statuses
    )
    count_exprs = (
        count_if(col("side") == status).alias(f"n_{status}") for status in statuses
    )
    return combined.groupBy("table_name", "study_seq").agg(*count_exprs)


def read_workbooks(
    spark: SparkSession, data_dir: str, sheet: str = "Milk"
) -> DataFrame:
    """Read one sheet from every workbook into typed rows and report unreadable files."""
    workbook_files = repartition_small_scan(read_table(spark, data_dir, "workbooks"))
    return workbooks.read_workbooks(
        spark, workbook_files, sheet, WORKBOOK_TEMPLATE[sheet]
    )


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gate_run_id: str = "g1",
    ingest_run_id: str = "i1",
) -> DataFrame:
    """Ingest each study's official, completed workbook and summarise the loaded rows by study and sheet."""
    inputs = read_tables(spark, data_dir, "workbooks", "studies")
    pooled_tables = ingest.ingest_workbooks(
        *inputs, gate_run_id, ingest_run_id, result_folder(spark, output)
    )
    combined = union_parts(
        pooled_tables[sheet].select(
            "study_seq",
            lit(sheet).alias("sheet"),
            "workbook_path",
            "animal_id",
            sum(isnotnull(column.name).cast("int") for column in columns).alias(
                "n_values"
            ),
        )
        for sheet, columns in WORKBOOK_TEMPLATE.items()
    )
    return combined.groupBy("study_seq", "sheet", "workbook_path").agg(
        count("*").alias("n_rows"),
        count_distinct("animal_id").alias("n_animals"),
        F.sum("n_values").alias("n_values"),
    )


def consolidate_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gate_run_id: str = "g1",
    ingest_run_id: str = "i1",
) -> DataFrame:
    """Consolidate the raw text sheets of completed studies into typed tables and return the digestibility table."""
    inputs = read_tables(spark, data_dir, "sheet_rows", "studies", "checklists")
    pooled_tables = ingest.consolidate_sheets(
        *inputs, gate_run_id, ingest_run_id, result_folder(spark, output)
    )
    value_columns = [
        "animal_id",
        "record_date",
        "nutrient",
        "method_name",
        "digestibility_pct",
    ]
    return pooled_tables["Digestibility"].select(
        "study_seq",
        "row_no",
        "revision",
        *value_columns,
        "gate_run_id",
        "ingest_run_id",
    )


def template_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, unknown and duplicate columns in each submitted sheet."""
    return sheets.template_conformance(read_table(spark, data_dir, "sheet_rows"))


def cell_error_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty or unparseable cells in each contributor's latest revision."""
    return sheets.cell_error_feedback(read_table(spark, data_dir, "sheet_rows"))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows per sheet and revision."""
    return revisions.count_revision_changes(read_table(spark, data_dir, "sheet_rows"))


def verification_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every revision of each study and report whether its current data is fully verified."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return quality.track_verification(sheet_rows, result_folder(spark, output))[
        "status"
    ]


def submission_to_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gate_run_id: str = "g1",
    ingest_run_id: str = "i1",
) -> DataFrame:
    """Gate, ingest, validate, share and export the submitted workbooks, then read back the exported milk records."""
    inputs = read_tables(spark, data_dir, "workbooks", "studies")
    exports = release.process_submissions(
        *inputs, gate_run_id, ingest_run_id, result_folder(spark, output)
    )
    return next(export for export in exports if export.stem.endswith("__Milk")).read(
        spark
    )


def _load_checklist_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return checklist.checklist_gate(
        *read_tables(spark, data_dir, "studies", "checklists")
    )
