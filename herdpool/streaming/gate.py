"""Streaming jobs that track each study's checklist status and buffer its measurements until it is cleared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from herdpool.operators.checklist import (
    split_by_admission,
    get_current_status,
    get_status_history,
)
from herdpool.operators.measurements import MAX_BROADCAST_IDS
from herdpool.session import run_concurrently
from herdpool.sources.tables import SCHEMAS
from herdpool.storage.scratch import Workspace
from herdpool.streaming.runtime import AVAILABLE_NOW, Trigger, start_merge_stream
from herdpool.streaming.tables import AppendTable, KeyedTable


def checklist_status_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each study's latest Status entry and whether it passes."""
    schema = "study_seq bigint, entry_id bigint, saved_at timestamp_ltz, n_open int, passed boolean"
    return KeyedTable(spark, f"{output}/gate", schema, ["study_seq"])


def start_checklist_gate(
    checklists: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain :func:`checklist_status_table`. Stale entries are ignored; a newer entry can reopen a study."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        checklist_status_table(batch.sparkSession, output).merge(batch_id, batch)

    return [
        start_merge_stream(get_current_status(checklists), merge_batch, output, trigger)
    ]


def cleared_studies_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of studies whose checklist has ever been complete, with the earliest completion time."""
    return KeyedTable(
        spark,
        f"{output}/cleared",
        "study_seq bigint, cleared_at timestamp_ltz",
        ["study_seq"],
    )


def pending_measurements_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of gas measurements whose study has not been cleared yet."""
    return KeyedTable(
        spark, f"{output}/held", SCHEMAS["gas_measurements"], ["study_seq", "row_id"]
    )


def released_measurements_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of gas measurements released for processing."""
    return AppendTable(spark, f"{output}/released", SCHEMAS["gas_measurements"])


def start_gated_admission(
    gas: DataFrame, checklists: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Release each gas measurement exactly once, as soon as its study's checklist has been completed.

    Reopening a study does not retract released rows. Pending rows are buffered in a table rather than in join
    state, where all rows of a large study would land in one partition and remain there after release.
    """
    measurements = gas.dropDuplicates(["row_id"])
    completions = get_status_history(checklists).filter(col("n_open") == 0)
    events = measurements.unionByName(
        completions.select("study_seq", col("saved_at").alias("cleared_at")),
        allowMissingColumns=True,
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_completion = col("cleared_at").isNotNull()
        cleared_table = cleared_studies_table(spark, output)
        pending_table = pending_measurements_table(spark, output)
        new_completions = batch.filter(is_completion).select("study_seq", "cleared_at")
        new_measurements = batch.filter(~is_completion).drop("cleared_at")
        with Workspace(spark) as workspace:
            completed_studies = _distinct_studies_with_hash_hint(
                new_completions, workspace
            )
            all_completions = new_completions.unionByName(
                cleared_table.read(before=batch_id, matching=completed_studies)
            )
            cleared_table.merge(
                batch_id,
                all_completions.groupBy("study_seq").agg(
                    F.min("cleared_at").alias("cleared_at")
                ),
            )

            admitted_studies = _distinct_studies_with_hash_hint(
                cleared_table.read(
                    matching=new_measurements.select("study_seq").distinct()
                ),
                workspace,
            )
            admitted, pending = split_by_admission(new_measurements, admitted_studies)
            released_backlog = workspace.keep(
                pending_table.read(before=batch_id, matching=completed_studies)
            )
            writes = [
                lambda: released_measurements_table(spark, output).append(
                    batch_id, admitted.unionByName(released_backlog)
                ),
                lambda: pending_table.merge(
                    batch_id,
                    pending,
                    deletes=released_backlog,
                    n_rows=batch.count() + released_backlog.count(),
                ),
            ]
            run_concurrently(spark, lambda write: write(), writes)

    return [start_merge_stream(events, merge_batch, output, trigger)]


def read_admission_status(spark: SparkSession, output: str) -> DataFrame:
    """Return the released and pending row counts and the clearance time for each study with measurements."""
    released = (
        released_measurements_table(spark, output)
        .read()
        .select("study_seq", lit(True).alias("released"))
    )
    pending = (
        pending_measurements_table(spark, output)
        .read_keys()
        .select("study_seq", lit(False).alias("released"))
    )
    return (
        released.unionByName(pending)
        .groupBy("study_seq")
        .agg(
            count_if("released").alias("n_released"),
            count_if(~col("released")).alias("n_held"),
        )
        .join(cleared_studies_table(spark, output).read(), "study_seq", "left")
    )


def _distinct_studies_with_hash_hint(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the distinct studies with a hash join hint, to avoid sorting the wide measurement rows."""
    studies = workspace.keep(df.select("study_seq").distinct())
    return studies.hint(
        "broadcast" if studies.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    )
