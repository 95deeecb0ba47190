"""Audit downloaded or emailed workbook copies for rows that were never pasted into the online workbook."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from herdpool.operators.columns import union_parts
from herdpool.operators.sheets import typed_sheets
from herdpool.operators.skew import get_latest_by_key, lookup_join
from herdpool.operators.submissions import OFFICIAL_COPY, parse_workbook_names
from herdpool.sources.tables import repartition_small_scan
from herdpool.sources.workbooks import aligned_workbook_rows
from herdpool.storage.scratch import Workspace
from herdpool.storage.versions import new_version, write_table
from herdpool.template import WORKBOOK_TEMPLATE, Template


def audit_offline_copies(
    workbooks: DataFrame, output: str, template: Template = WORKBOOK_TEMPLATE
) -> dict[str, DataFrame]:
    """Publish the ``unpasted_rows`` of all copies and an ``audit`` table with one outcome per copy and sheet.

    A row counts as pasted if the same sheet of the study's latest online workbook has a row with the same typed
    values, at any position. Only the copies and the online workbooks of their studies are parsed, each once.
    """
    parsed_names = parse_workbook_names(workbooks).filter("name_ok")
    is_online = col("copy_kind") == OFFICIAL_COPY
    online = parsed_names.filter(is_online).withColumn(
        "official_id", col("workbook_id")
    )
    official = get_latest_by_key(
        online, ["study_seq"], struct("modified_at", "workbook_id"), ["official_id"]
    )
    with Workspace(workbooks.sparkSession) as workspace, new_version(
        workbooks.sparkSession, output
    ) as version:
        copies = workspace.keep(
            lookup_join(
                parsed_names.filter(~is_online).select("workbook_id", "study_seq"),
                official,
                ["study_seq"],
            )
        )
        required_ids = copies.select(
            explode(array("workbook_id", "official_id")).alias("workbook_id")
        ).distinct()
        contents = repartition_small_scan(
            workbooks.select("workbook_id", "file_bytes")
        ).join(required_ids, "workbook_id", "left_semi")
        aligned_rows = workspace.keep(aligned_workbook_rows(contents, template))
        unpasted = write_table(
            _find_unpasted_rows(
                workspace.keep(_parse_typed_rows(aligned_rows, template)), copies
            ),
            f"{version}/unpasted_rows",
        )
        audit = write_table(
            _build_audit_outcomes(copies, aligned_rows, unpasted, template),
            f"{version}/audit",
        )
        return {"unpasted_rows": unpasted, "audit": audit}


def _parse_typed_rows(aligned_rows: DataFrame, template: Template) -> DataFrame:
    """Return each data row with its typed ``values`` packed into a struct for null-safe comparison."""
    sheets = (
        rows.withColumn("sheet", lit(sheet))
        for sheet, rows in typed_sheets(aligned_rows, template).items()
    )
    column_names = dict.fromkeys(
        column.name for columns in template.values() for column in columns
    )
    rows = union_parts(sheets, allow_missing=True)
    return rows.select(
        "workbook_id", "sheet", "row_no", struct(*column_names).alias("values")
    )


def _find_unpasted_rows(rows: DataFrame, copies: DataFrame) -> DataFrame:
    pasted = rows.select(
        col("workbook_id").alias("official_id"), "sheet", "values"
    ).distinct()
    unmatched = lookup_join(
        rows.join(copies, "workbook_id"), pasted, pasted.columns, "left_anti"
    )
    return unmatched.select("study_seq", "workbook_id", "sheet", "row_no", "values.*")


def _build_audit_outcomes(
    copies: DataFrame, aligned_rows: DataFrame, unpasted: DataFrame, template: Template
) -> DataFrame:
    join_keys = ["workbook_id", "sheet"]
    read_errors = aligned_rows.filter(isnotnull("error")).select("workbook_id", "error")
    is_readable = isnull("error")
    outcome = (
        when(~is_readable, "copy_unreadable")
        .when(isnull("official_id"), "no_official")
        .when(isnotnull("official_error"), "official_unreadable")
        .when(col("n_unpasted") > 0, "unpasted")
        .otherwise("ok")
    )
    return (
        copies.join(read_errors, "workbook_id", "left")
        .join(read_errors.toDF("official_id", "official_error"), "official_id", "left")
        .withColumn("sheet", explode(lit(list(template))))
        .join(
            aligned_rows.groupBy(*join_keys).agg(count("*").alias("n_rows")),
            join_keys,
            "left",
        )
        .join(
            unpasted.groupBy(*join_keys).agg(count("*").alias("n_unpasted")),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            "study_seq",
            "official_id",
            *(
                when(is_readable, zeroifnull(name)).alias(name)
                for name in ("n_rows", "n_unpasted")
            ),
            outcome.alias("outcome"),
        )
    )
