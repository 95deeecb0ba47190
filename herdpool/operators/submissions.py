"""Validate submissions against the roster: one correctly named, correctly shared online workbook per study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    struct,
    transform,
    when,
    zeroifnull,
)

from herdpool.functions.names import parse_workbook_name
from herdpool.functions.text import folded
from herdpool.operators.checklist import get_current_status
from herdpool.operators.skew import lookup_join

OFFICIAL_COPY = "shared"


def parse_workbook_names(workbooks: DataFrame) -> DataFrame:
    """Add ``study_seq``, ``lab`` and ``study_no`` parsed from the file name, and a ``name_ok`` flag."""
    parsed = workbooks.withColumns(parse_workbook_name("file_name"))
    return parsed.withColumn("name_ok", col("study_seq").isNotNull())


def audit_workbook_roster(studies: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return one audit finding per study number, and one per online workbook with a malformed name."""
    online = _get_online_workbooks(workbooks)
    submitted = (
        online.filter("name_ok")
        .groupBy("study_seq")
        .agg(
            F.min(struct("workbook_id", "lab", "study_no")).alias("first"),
            count("*").alias("n"),
        )
    )
    name_matches_roster = (col("first.lab") == col("lab")) & (
        col("first.study_no") == col("study_no")
    )
    finding = (
        when(col("listed").isNull(), "unregistered")
        .when(col("n").isNull(), "missing")
        .when(col("n") > 1, "duplicate")
        .when(name_matches_roster, "ok")
        .otherwise("name_mismatch")
    )
    study_findings = (
        studies.withColumn("listed", lit(True))
        .join(submitted, "study_seq", "full")
        .select(
            "study_seq",
            "first.workbook_id",
            zeroifnull("n").alias("n_workbooks"),
            finding.alias("finding"),
        )
    )
    malformed = online.filter(~col("name_ok")).select(
        "study_seq",
        "workbook_id",
        lit(1).alias("n_workbooks"),
        lit("malformed").alias("finding"),
    )
    return study_findings.unionByName(malformed)


def official_submissions(workbooks: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the online workbooks, flagging those shared with anyone other than the study's data manager."""
    managers = studies.select("study_seq", folded("data_manager").alias("manager"))
    addresses = array_distinct(array_compact(transform("shared_with", folded)))
    has_access = coalesce(array_contains("addresses", col("manager")), lit(False))
    n_others = zeroifnull(array_size("addresses")) - has_access.cast("int")
    online = _get_online_workbooks(workbooks).select(
        "workbook_id", "study_seq", addresses.alias("addresses")
    )
    return lookup_join(online, managers, ["study_seq"]).select(
        "workbook_id",
        "study_seq",
        has_access.alias("manager_has_access"),
        n_others.alias("n_others"),
        (n_others > 0).alias("wrongly_shared"),
    )


def screen_workbooks(workbooks: DataFrame, studies: DataFrame) -> DataFrame:
    """Return every workbook with its ``rejection`` reason, which is null for a registered study's accepted workbook."""
    parsed = parse_workbook_names(workbooks)
    latest_workbooks = (
        _get_online_workbooks(workbooks)
        .groupBy("study_seq")
        .agg(
            max_by("workbook_id", struct("modified_at", "workbook_id")).alias(
                "newest_id"
            )
        )
        .join(studies, "study_seq", "left_semi")
    )
    rejection = (
        when(col("copy_kind") != OFFICIAL_COPY, "not_the_online_copy")
        .when(~col("name_ok"), "malformed_name")
        .when(col("newest_id").isNull(), "not_on_roster")
        .when(col("newest_id") != col("workbook_id"), "superseded")
    )
    return lookup_join(parsed, latest_workbooks, ["study_seq"]).select(
        "workbook_id",
        "study_seq",
        col("file_name").alias("workbook_file"),
        concat_ws("/", "folder", "file_name").alias("workbook_path"),
        rejection.alias("rejection"),
    )


def submission_tracker(
    studies: DataFrame,
    workbooks: DataFrame,
    checklists: DataFrame,
    sheet_rows: DataFrame,
) -> DataFrame:
    """Count, per lab, the studies that have a workbook, have started, have passed and have been revised."""
    status_tables = [
        _get_online_workbooks(workbooks)
        .select("study_seq", lit(True).alias("has_workbook"))
        .distinct(),
        get_current_status(checklists).select("study_seq", "passed"),
        checklists.groupBy("study_seq").agg(F.max("saved_at").alias("saved_at")),
        sheet_rows.groupBy("study_seq").agg(
            (F.min("revision") < F.max("revision")).alias("revised")
        ),
    ]
    progress = studies.select("study_seq", "lab")
    for status_table in status_tables:
        progress = progress.join(status_table, "study_seq", "left")
    return progress.groupBy("lab").agg(
        count("*").alias("n_studies"),
        count("has_workbook").alias("n_with_workbook"),
        count("passed").alias("n_started"),
        count_if("passed").alias("n_passed"),
        count_if("revised").alias("n_revised"),
        F.max("saved_at").alias("last_saved_at"),
    )


def _get_online_workbooks(workbooks: DataFrame) -> DataFrame:
    return parse_workbook_names(workbooks.filter(col("copy_kind") == OFFICIAL_COPY))
