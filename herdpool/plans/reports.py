"""Quality reports that a study's data manager can open as a spreadsheet.

``<output>/reports/study_007.xlsx`` is always the current report for study 7. It has three sheets: ``Summary`` with
the verdict and per-rule counts, ``Failures`` with the rows to revise, and ``Further files`` listing any overflow
files. Those are stored in the run's version folder, so a shorter report never points to stale parts of an older one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    map_values,
    raise_error,
    struct,
    when,
)

from herdpool.functions.planning import typed_literal
from herdpool.functions.text import folded, normalise_name
from herdpool.functions.times import utc_clock
from herdpool.operators import quality
from herdpool.operators.skew import id_block, lookup_join, with_preceding_aggregate
from herdpool.sinks.workbooks import sheet_lines, write_workbooks
from herdpool.sinks.xlsx import ROWS_PER_WORKBOOK, text_row
from herdpool.sources.xlsx import raw_rows
from herdpool.storage import files
from herdpool.storage.scratch import Workspace, materialize
from herdpool.storage.versions import new_version, read_published, write_table
from herdpool.template import POOLED_SHEETS

VERIFIED, REVISE = "fully verified", "revise"

_SUMMARY = "Summary"
_FAILURES = "Failures"
_FURTHER = "Further files"
_SHEETS = {
    _SUMMARY: ("verdict", "study_seq", "rule_name", "rule", "n_checked", "n_failed"),
    _FAILURES: (
        "study_seq",
        "sheet",
        "animal_id",
        "time",
        "bad_number",
        "entered",
        "rule",
        "rule_name",
        "row_id",
    ),
    _FURTHER: ("path", "n_rows"),
}
# Measurement time columns, ordered from most to least precise.
_TIME_COLUMNS = ("measured_at", "fed_at", "record_date")


def write_contributor_reports(
    pool: Mapping[str, DataFrame],
    studies: DataFrame,
    output: str,
    rules: Sequence[quality.Rule] = quality.STANDARD_RULES,
    max_rows: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Write a report for each roster row in ``studies``, with at most ``max_rows`` failures per file.

    Publishes ``further_files`` and ``recipients``, and returns the latter: each study's ``data_manager``,
    ``verdict`` and ``path`` relative to ``output``. Reports for studies no longer in ``studies`` are not listed.
    """
    spark = studies.sparkSession
    study = col("study_seq")
    rule_description = typed_literal(
        {rule.name: rule.in_words() for rule in rules}, "map<string, string>"
    )[col("rule_name")]
    report_path = format_string("reports/study_%03d.xlsx", study)
    with Workspace(spark) as workspace, new_version(spark, output) as version:
        checked_studies = workspace.keep(
            studies.select(study, folded("data_manager").alias("data_manager"))
        )
        tables_with_location = {
            name: _with_location(name, pool[name])
            for name in {rule.table for rule in rules}
        }
        failures = workspace.keep(
            quality.failing_rows(
                {**pool, **tables_with_location},
                rules,
                checked_studies,
                shown=["location"],
            )
        )
        n_failed = F.sum("n_failed").over(Window.partitionBy(study))
        counts = quality.build_quality_report(
            pool, rules, checked_studies, failures
        ).withColumn("rule", rule_description)
        summary = workspace.keep(
            counts.withColumn("verdict", when(n_failed > 0, REVISE).otherwise(VERIFIED))
        )

        part = floor(col("position") / max_rows)
        version_name = version.rpartition("/")[2]
        overflow_path = format_string(
            f"{version_name}/reports/study_%03d.part%d.xlsx", study, part + 1
        )
        failure_details = workspace.keep(
            _number_failures(failures)
            .select(
                "*",
                "location.*",
                rule_description.alias("rule"),
                _out_of_range_value(rules).alias("bad_number"),
            )
            .withColumn("path", when(part == 0, report_path).otherwise(overflow_path))
        )
        overflow_files = (
            failure_details.filter(part > 0)
            .groupBy(study, "path", part.alias("part"))
            .agg(count("*").alias("n_rows"))
        )
        overflow_files = write_table(overflow_files, f"{version}/further_files")
        rule_number = array_position(
            lit([rule.name for rule in rules]), col("rule_name")
        )
        lines = [
            sheet_lines(
                summary, report_path, lit(_SUMMARY), rule_number, _SHEETS[_SUMMARY]
            ),
            sheet_lines(
                failure_details,
                col("path"),
                lit(_FAILURES),
                col("position"),
                _SHEETS[_FAILURES],
            ),
            sheet_lines(
                overflow_files,
                report_path,
                lit(_FURTHER),
                col("part"),
                _SHEETS[_FURTHER],
            ),
        ]
        write_workbooks(
            lines,
            output,
            {sheet: text_row(columns) for sheet, columns in _SHEETS.items()},
        )
        recipients = checked_studies.join(
            summary.select(study, "verdict").distinct(), "study_seq"
        )
        return write_table(
            recipients.withColumn("path", report_path), f"{version}/recipients"
        )


def read_contributor_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the current reports' failures with each study's ``verdict``. Verified studies get a row with rule ``none``."""
    recipients, overflow_files = (
        read_published(spark, output, name) for name in ("recipients", "further_files")
    )
    paths = (
        recipients.select("path")
        .union(overflow_files.select("path"))
        .toArrow()["path"]
        .to_pylist()
    )
    reports = spark.read.format("binaryFile").load(
        [files.literal_path(f"{output}/{path}") for path in paths]
    )
    layout = {
        sheet: list(map(normalise_name, _SHEETS[sheet]))
        for sheet in (_SUMMARY, _FAILURES)
    }
    sheet_or_error = when(isnull("error"), col("sheet")).otherwise(
        raise_error(concat_ws(": ", "path", "error"))
    )
    parsed_rows = raw_rows(reports.select("path", "content"), "content", layout)
    rows = materialize(parsed_rows.select(sheet_or_error.alias("found_in"), "cells"))

    def read_sheet(sheet: str, /, **dtypes: str) -> DataFrame:
        values = (
            get("cells", _SHEETS[sheet].index(name)).cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        )
        return rows.filter(col("found_in") == sheet).select(*values)

    verdicts = read_sheet(_SUMMARY, study_seq="bigint", verdict="string").distinct()
    key_types = {"study_seq": "bigint", "rule_name": "string", "row_id": "bigint"}
    failures = read_sheet(
        _FAILURES, **key_types, sheet="string", animal_id="bigint", bad_number="double"
    )
    verified_studies = verdicts.filter(col("verdict") == VERIFIED).withColumns(
        {"rule_name": lit("none"), "row_id": lit(0)}
    )
    return lookup_join(failures, verdicts, ["study_seq"]).unionByName(
        verified_studies, allowMissingColumns=True
    )


def _with_location(table_name: str, df: DataFrame) -> DataFrame:
    """Add a ``location`` struct (sheet, animal and time) so that a contributor can find the row in their workbook."""
    sheet = (
        col("sheet")
        if "sheet" in df.columns
        else lit(POOLED_SHEETS.get(table_name, [table_name])[0])
    )
    animal = col("animal_id") if "animal_id" in df.columns else lit(None)
    dtypes = dict(df.dtypes)
    times = [
        utc_clock(name) if dtypes[name] == "timestamp" else col(name)
        for name in _TIME_COLUMNS
        if name in dtypes
    ]
    time = coalesce(*(time.cast("timestamp_ntz") for time in [*times, lit(None)]))
    location = struct(
        sheet.alias("sheet"),
        animal.cast("bigint").alias("animal_id"),
        time.alias("time"),
    )
    return df.withColumn("location", location)


def _number_failures(failures: DataFrame) -> DataFrame:
    order_by = ["row_id", "rule_name"]
    numbered = with_preceding_aggregate(
        failures, "position", F.sum, lit(1), ["study_seq"], order_by, id_block("row_id")
    )
    return numbered.fillna({"position": 0})


def _out_of_range_value(rules: Sequence[quality.Rule]) -> Column:
    """Return the value that violates a single-column range rule, or null for other rules."""
    rule_names = [
        rule.name
        for rule in rules
        if isinstance(rule, quality.InRange) and len(rule.columns) == 1
    ]
    value = get(map_values(from_json("entered", "map<string, double>")), 0)
    return when(col("rule_name").isin(rule_names), value)
