"""Quality control jobs that publish contributor feedback and track revision history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from herdpool.operators import quality, revisions
from herdpool.storage.versions import new_version, read_published, write_table

_STUDIES_PER_FOLDER = 10_000


def run_quality_control(
    tables: Mapping[str, DataFrame],
    studies: DataFrame,
    output: str,
    rules: Sequence[quality.Rule] = quality.STANDARD_RULES,
    row_key: str = "row_id",
) -> dict[str, DataFrame]:
    """Validate the given studies against the rules, and publish the ``report`` and the ``failing_rows``.

    Both are partitioned by study block and sorted by study, so :func:`read_study_feedback` can skip most other data.
    """
    with new_version(studies.sparkSession, output) as version:
        checked_studies = write_table(
            studies.select("study_seq"), f"{version}/checked_studies"
        )
        failures = _write_by_study(
            quality.failing_rows(tables, rules, checked_studies, row_key),
            f"{version}/failing_rows",
        )
        report = quality.build_quality_report(
            tables, rules, checked_studies, failures, row_key
        )
        return {
            "report": _write_by_study(report, f"{version}/report"),
            "failing_rows": failures,
        }


def read_study_feedback(
    spark: SparkSession, folder: str, study_seq: int, table: str = "report"
) -> DataFrame:
    """Read one study's rows from the current ``report`` or ``failing_rows`` table."""
    study_filter = (col("study_block") == study_seq // _STUDIES_PER_FOLDER) & (
        col("study_seq") == study_seq
    )
    return read_published(spark, folder, table).filter(study_filter).drop("study_block")


def track_verification(sheet_rows: DataFrame, output: str) -> dict[str, DataFrame]:
    """Validate every revision, and publish the history of ``runs`` and each study's ``status``."""
    with new_version(sheet_rows.sparkSession, output) as version:
        runs = write_table(revisions.build_quality_runs(sheet_rows), f"{version}/runs")
        return {
            "runs": runs,
            "status": write_table(
                revisions.verification_status(runs), f"{version}/status"
            ),
        }


def _write_by_study(df: DataFrame, path: str) -> DataFrame:
    """Write sorted partitions of multiple studies, as one partition per study would create millions of small files."""
    with_blocks = df.withColumn(
        "study_block", floor(col("study_seq") / _STUDIES_PER_FOLDER)
    )
    sorted_rows = with_blocks.hint("rebalance", "study_block").sortWithinPartitions(
        "study_block", "study_seq"
    )
    return write_table(sorted_rows, path, partition_by=["study_block"]).drop(
        "study_block"
    )
