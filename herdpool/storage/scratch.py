"""Intermediate tables stored in the cluster's shared checkpoint folder so they survive executor loss."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from herdpool.session import CONCURRENT_WRITER_SETTINGS, settings
from herdpool.storage import files
from herdpool.storage.versions import write_table

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups limit the writer's buffer size and let the next pass split a file across tasks.
_WORKSPACE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}

_log = logging.getLogger(__name__)
_scratch_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    with _scratch_folder_lock:
        folder = (
            spark.conf.get(_CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if folder:
            return folder.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="herdpool-"))
        return spark.sparkContext.getCheckpointDir()


@cache
def _session_scratch(spark: SparkSession, parent: str) -> str:
    return files.TemporaryFolder(spark, parent).path


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when the application ends."""
    return f"{_session_scratch(spark, shared_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def result_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a unique persistent path in the shared folder."""
    folder = (
        output or f"{shared_folder(spark)}/herdpool-results-{uuid.uuid4().hex[:12]}"
    )
    _log.info("Results go to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back to truncate its lineage and give Spark accurate size statistics."""
    return write_table(rows, scratch_folder(rows.sparkSession, "table"))


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching ``condition`` (default: all) in the same pass."""
    return _store_and_count(materialize, rows, condition)


class Workspace:
    """Context manager for the intermediate tables of a multi-pass job. The tables are deleted on exit.

    Writing a table immediately frees its upstream shuffle files, so disk usage is bounded by the largest pass
    rather than the sum of all passes. Use :meth:`result` for tables that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, files.TemporaryFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.drop(*self._folders)

    def keep(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize a DataFrame in the workspace's session. Partition columns should have low cardinality."""
        folder = files.TemporaryFolder(self._spark, shared_folder(self._spark))
        table = self._write(rows, f"{folder.path}/table", partition_by)
        self._folders[table] = folder
        return table

    def keep_counting(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Run :meth:`keep` and count the rows matching ``condition`` (default: all) in the same pass."""
        return _store_and_count(self.keep, rows, condition)

    def drop(self, *tables: DataFrame) -> None:
        """Delete intermediate tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame like :meth:`keep`, but retain it until the application ends."""
        return self._write(rows, scratch_folder(self._spark, "table"))

    def _write(
        self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        with settings(
            rows.sparkSession,
            SHUFFLE_CLEANUP_SETTINGS
            | (CONCURRENT_WRITER_SETTINGS if partition_by else {}),
        ):
            rows.write.options(**_WORKSPACE_WRITE_OPTIONS).partitionBy(
                *partition_by
            ).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(files.literal_path(path))


def _store_and_count(
    materialize_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    condition: Column | None,
) -> tuple[DataFrame, int]:
    observation = Observation()
    count_expr = count_if(lit(True) if condition is None else condition)
    table = materialize_fn(rows.observe(observation, count_expr.alias("n")))
    return table, observation.get["n"]
