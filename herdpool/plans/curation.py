"""Jobs that maintain the pooled tables: quality gating, deduplication and merging revisions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from herdpool.operators import checklist, measurements, revisions
from herdpool.operators.revisions import WEIGHING_KEY
from herdpool.operators.sheets import align_rows, latest_revision, typed_rows
from herdpool.operators.skew import get_latest_by_key
from herdpool.session import CONCURRENT_WRITER_SETTINGS, run_concurrently, settings
from herdpool.storage.scratch import materialize
from herdpool.storage.versions import (
    new_version,
    publish_tables,
    read_published,
    write_table,
    write_tables,
)
from herdpool.template import REVISION_TEMPLATE

_WEIGHT_SHEET = "BodyWeight"


def gate_pool(
    pooled_tables: Mapping[str, DataFrame],
    studies: DataFrame,
    checklists: DataFrame,
    output: str,
) -> dict[str, DataFrame]:
    """Publish each table partitioned by ``admission``: ``admitted`` for passing studies, otherwise ``held``.

    Returns the partitions read back from storage, keyed by ``admitted/<table>`` and ``held/<table>``.
    """
    passing_studies = materialize(
        checklist.get_passing_studies(studies, checklists).select("study_seq")
    )
    spark = studies.sparkSession
    with new_version(spark, output) as version, settings(
        spark, CONCURRENT_WRITER_SETTINGS
    ):

        def write_partitioned(name: str) -> DataFrame:
            return write_table(
                checklist.with_admission(pooled_tables[name], passing_studies),
                f"{version}/{name}",
                ["admission"],
            )

        written_tables = run_concurrently(spark, write_partitioned, pooled_tables)
    return {
        f"{status}/{name}": df.filter(col("admission") == status).drop("admission")
        for name, df in zip(pooled_tables, written_tables)
        for status in (checklist.ADMITTED, checklist.HELD)
    }


def deduplicate_gas(gas: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish the latest record per key to ``measurements`` and rows with a missing key to ``quarantine``."""
    deduplicated, quarantined = measurements.deduplicate_measurements(gas)
    return publish_tables(
        {"measurements": deduplicated, "quarantine": quarantined}, output
    )


def initialise_weight_table(production: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Publish one pooled weighing per animal and day to ``weights`` and rows with a missing key to ``quarantine``."""
    weights, quarantined = _deduplicate_weighings(
        production.filter(col("sheet") == _WEIGHT_SHEET), "row_id"
    )
    return publish_tables({"weights": weights, "quarantine": quarantined}, folder)


def merge_revised_weights(sheet_rows: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Merge each study's latest revision into the stored ``weights``.

    The new table is published together with ``changes`` and ``quarantine`` (rows with an incomplete key).
    The merge is idempotent, and an interrupted run leaves the stored table unchanged.
    """
    spark = sheet_rows.sparkSession
    columns = REVISION_TEMPLATE[_WEIGHT_SHEET]
    aligned = align_rows(latest_revision(sheet_rows), {_WEIGHT_SHEET: columns})
    submitted = materialize(
        typed_rows(aligned.withColumn("raw_cells", col("cells")), columns)
    )
    revised, quarantined = _deduplicate_weighings(submitted, "row_no")
    changes = revisions.diff_weights(read_published(spark, folder, "weights"), revised)
    with new_version(spark, folder) as version:
        written_tables = write_tables(
            {"changes": changes, "quarantine": quarantined}, version
        )
        active_rows = written_tables["changes"].filter(col("merge_action") != "deleted")
        weights = active_rows.select(
            *WEIGHING_KEY, col("new_weight_kg").alias("weight_kg")
        )
        return {**written_tables, "weights": write_table(weights, f"{version}/weights")}


def _deduplicate_weighings(
    rows: DataFrame, order_col: str
) -> tuple[DataFrame, DataFrame]:
    has_key = col("animal_id").isNotNull() & col("record_date").isNotNull()
    return get_latest_by_key(
        rows.filter(has_key), WEIGHING_KEY, order_col, ["weight_kg"]
    ), rows.filter(~has_key)
