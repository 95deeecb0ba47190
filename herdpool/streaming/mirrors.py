"""Streaming jobs that mirror a growing source: current sheet rows and an analysis copy of a shared table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from herdpool.operators.columns import prepare_for_analysis
from herdpool.operators.skew import semi_join
from herdpool.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    read_appended,
    start_append_stream,
    start_merge_stream,
)
from herdpool.streaming.tables import KeyedTable


def current_rows_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of sheet rows from each study's latest revision."""
    schema = (
        "study_seq bigint, sheet string, row_no int, revision int, cells array<string>"
    )
    return KeyedTable(
        spark, f"{output}/current_rows", schema, ["study_seq", "sheet", "row_no"]
    )


def start_revision_upsert(
    sheet_rows: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert incoming sheet rows into :func:`current_rows_table`.

    Each revision is a full snapshot, so the first row of a newer revision deletes all existing rows of the study.
    Rows from older revisions are ignored. A small table tracks revision numbers to avoid scanning the stored rows.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows_table = current_rows_table(spark, output)
        revisions_table = KeyedTable(
            spark,
            f"{output}/revisions",
            "study_seq bigint, revision int",
            ["study_seq"],
        )
        batch_revisions = batch.groupBy("study_seq").agg(
            F.max("revision").alias("arrived")
        )
        studies = batch_revisions.join(
            revisions_table.read(batch_id, batch_revisions.select("study_seq")),
            "study_seq",
            "left",
        )
        latest_revision = greatest("arrived", "revision").alias("revision")
        updated_studies = studies.filter(
            ~latest_revision.eqNullSafe(col("revision"))
        ).select("study_seq", latest_revision)

        latest_rows = semi_join(
            batch,
            studies.select("study_seq", latest_revision),
            ["study_seq", "revision"],
        )
        rows_table.merge(
            batch_id,
            latest_rows.distinct(),
            deletes=rows_table.read(batch_id, updated_studies.select("study_seq")),
        )
        revisions_table.merge(batch_id, updated_studies)

    return [
        start_merge_stream(sheet_rows.drop("saved_at"), merge_batch, output, trigger)
    ]


def start_share_mirror(
    shared: DataFrame,
    output: str,
    trigger: Trigger = AVAILABLE_NOW,
    key: str = "row_id",
) -> list[StreamingQuery]:
    """Append new rows to a mirror, dropping lineage columns, converting times to UTC and deduplicating by ``key``."""
    return [
        start_append_stream(
            prepare_for_analysis(shared).dropDuplicates([key]), output, trigger
        )
    ]


def read_mirror(spark: SparkSession, output: str) -> DataFrame:
    """Read the mirror maintained by :func:`start_share_mirror`."""
    return read_appended(spark, output)
