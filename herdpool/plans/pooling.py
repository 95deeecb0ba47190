"""Build the pooled tables used by the analyses from a folder of workbooks with all 15 data sheets.

Each file name starts with its study number, as in ``007_Lab_2.xlsx``. Sheets that are too long for one file continue,
with repeated headers, in ``007_Lab_2.part2.xlsx`` and so on. Only the first file's checklist is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    when,
)

from herdpool.operators.checklist import ADMITTED, HELD
from herdpool.operators.columns import add_lineage
from herdpool.operators.sheets import invalid_cells, typed_rows
from herdpool.operators.skew import id_block, lookup_join, with_preceding_aggregate
from herdpool.plans.ingest import decide_workbooks
from herdpool.session import settings
from herdpool.sources.workbooks import aligned_workbook_rows, workbook_folder
from herdpool.storage.scratch import Workspace
from herdpool.storage.versions import new_version, write_table, write_tables
from herdpool.template import (
    CHECKLIST_TEMPLATE,
    FULL_TEMPLATE,
    POOLED_SHEETS,
    UNPOOLED_SHEETS,
)

_FILE_NAME_PATTERN = r"\A((-?[0-9]{1,19})_.+?)(?:\.part([0-9]{1,9}))?\.xlsx\z"
_SOURCE_COLUMNS = ("workbook_file", "workbook_path")
# By default Spark counts a file as at least 4 MB, and so starts a task for every 32 small workbooks.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def pool_workbooks(
    spark: SparkSession,
    folder: str,
    studies: DataFrame,
    gate_run_id: str,
    ingest_run_id: str,
    output: str,
) -> dict[str, DataFrame]:
    """Pool every sheet of the workbooks whose study is on the roster and whose checklist is complete.

    Publishes the six pooled tables, a typed table for each of the four other sheets, the ``invalid_cells`` with
    their raw text, and ``workbooks``, which records the outcome and reason for every file. The pooled tables are
    named ``<table>.parquet``, so the published version can be used as a data folder.

    A study is pooled completely or not at all, and only from its latest workbook. ``row_id`` increases by study,
    file, sheet and row, so the ids are deterministic for the same input files.
    """
    workbooks = workbook_folder(spark, folder)
    with Workspace(spark) as workspace, new_version(spark, output) as version:
        # Reading the few rejected files is cheaper than shuffling all files to filter them out.
        contents = workbooks.select("workbook_id", "file_bytes")
        with settings(spark, _SMALL_FILE_SETTINGS):
            screened = workspace.keep(
                _screen_files(workspace.keep(workbooks.drop("file_bytes")), studies)
            )
            # Partition by sheet so that each table scans only its own rows.
            aligned_rows = workspace.keep(
                aligned_workbook_rows(contents, CHECKLIST_TEMPLATE | FULL_TEMPLATE),
                ["sheet"],
            )
        decisions = write_table(
            _propagate_study_decisions(screened, aligned_rows), f"{version}/workbooks"
        )
        sheet_offsets = workspace.keep(
            _with_row_id_offsets(
                aligned_rows, decisions.filter(col("outcome") == ADMITTED)
            )
        )

        def get_admitted_rows(*sheet_names: str) -> DataFrame:
            return aligned_rows.filter(col("sheet").isin(*sheet_names)).join(
                sheet_offsets, ["workbook_id", "sheet"]
            )

        def build_typed_table(
            sheet_names: tuple[str, ...], *leading_columns: str
        ) -> DataFrame:
            columns = FULL_TEMPLATE[sheet_names[0]]
            df = typed_rows(get_admitted_rows(*sheet_names), columns).withColumn(
                "row_id", col("first_id") + col("row_no")
            )
            return df.select(
                *leading_columns, *(column.name for column in columns), *_SOURCE_COLUMNS
            )

        tables = {
            f"{table}.parquet": build_typed_table(
                sheet_names, "row_id", "study_seq", *["sheet"] * (len(sheet_names) > 1)
            )
            for table, sheet_names in POOLED_SHEETS.items()
        }
        tables |= {
            sheet: build_typed_table((sheet,), "row_id", "study_seq")
            for sheet in UNPOOLED_SHEETS
        }
        tables["invalid_cells"] = invalid_cells(
            get_admitted_rows(*FULL_TEMPLATE), FULL_TEMPLATE
        ).select(
            "study_seq",
            "sheet",
            "row_no",
            "column_name",
            "problem",
            "raw_text",
            *_SOURCE_COLUMNS,
        )
        tables = {
            name: add_lineage(df, gate_run_id, ingest_run_id)
            for name, df in tables.items()
        }
        written_tables = write_tables(tables, version)
    return {
        **{name.removesuffix(".parquet"): df for name, df in written_tables.items()},
        "workbooks": decisions,
    }


def _screen_files(workbooks: DataFrame, studies: DataFrame) -> DataFrame:
    """Return every file with its study, ``part`` number and ``rejection`` reason, which is null for eligible files."""
    stem, study, part = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_names = workbooks.select(
        "workbook_id",
        "modified_at",
        study.try_cast("bigint").alias("study_seq"),
        coalesce(part.try_cast("int"), lit(1)).alias("part"),
        concat_ws("/", "folder", stem).alias("workbook"),
        col("file_name").alias("workbook_file"),
        concat_ws("/", "folder", "file_name").alias("workbook_path"),
    )
    latest_workbooks = (
        parsed_names.groupBy("study_seq")
        .agg(max_by("workbook", struct("modified_at", "workbook")).alias("newest"))
        .join(studies, "study_seq", "left_semi")
    )
    rejection = (
        when(isnull("study_seq"), "malformed_name")
        .when(isnull("newest"), "not_on_roster")
        .when(col("newest") != col("workbook"), "superseded")
    )
    return lookup_join(parsed_names, latest_workbooks, ["study_seq"]).withColumn(
        "rejection", rejection
    )


def _propagate_study_decisions(
    screened: DataFrame, aligned_rows: DataFrame
) -> DataFrame:
    """Apply the first part's decision to a workbook's other parts, or hold them if any is missing or unreadable."""
    outcome, part = col("outcome"), col("part")
    file_decisions = decide_workbooks(screened, aligned_rows).join(
        screened.select("workbook_id", part), "workbook_id"
    )
    hold_reason = (
        when(bool_or(outcome == "unreadable"), "part_unreadable")
        .when((F.min(part) != 1) | (F.max(part) != count("*")), "part_missing")
        .otherwise(min_by("reason", part))
    )
    hold_reasons = (
        file_decisions.filter(outcome != "rejected")
        .groupBy("study_seq")
        .agg(hold_reason.alias("obstacle"))
    )
    is_file_failure = outcome.isin("rejected", "unreadable")
    decision_columns = {
        "outcome": when(is_file_failure, outcome)
        .when(isnull("obstacle"), ADMITTED)
        .otherwise(HELD),
        "reason": when(is_file_failure, col("reason")).otherwise(col("obstacle")),
    }
    return (
        lookup_join(file_decisions, hold_reasons, ["study_seq"])
        .withColumns(decision_columns)
        .drop("obstacle")
    )


def _with_row_id_offsets(aligned_rows: DataFrame, admitted: DataFrame) -> DataFrame:
    """Return each sheet of each admitted file with ``first_id``, the offset to add to its row numbers."""
    sheet_lengths = aligned_rows.groupBy("workbook_id", "sheet").agg(
        F.max("row_no").alias("last_row")
    )
    sheets = sheet_lengths.join(
        admitted.select("workbook_id", "study_seq", "part", *_SOURCE_COLUMNS),
        "workbook_id",
    )
    order_by = ["study_seq", "part", "sheet"]
    offsets = with_preceding_aggregate(
        sheets, "first_id", F.sum, col("last_row"), [], order_by, id_block("study_seq")
    )
    return offsets.fillna({"first_id": 0})
