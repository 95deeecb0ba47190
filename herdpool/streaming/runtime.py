"""Helpers for running streaming jobs.

Data can arrive months late and must never be dropped, so the jobs set no watermark. Their state therefore grows
with the data and is stored off-heap in RocksDB, unless the session configures another state store provider.

Every ``start_*`` function in this package takes input streams, an output folder that also holds the checkpoint,
and a trigger, and returns its running queries. Restarting with the same folder resumes from the checkpoint.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from herdpool.sources.tables import SCHEMAS
from herdpool.storage.files import literal_path
from herdpool.storage.scratch import Workspace

Trigger = Mapping[str, object]

# Process all available data, then stop. Use {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the schema of the named table."""
    # By default Spark ignores files over a week older than the newest, which could skip files moved in from elsewhere.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(folder)


def start_append_stream(
    stream: DataFrame, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a Parquet table in ``folder`` with exactly-once semantics. See :func:`read_appended`."""
    return _start_query(
        stream,
        stream.writeStream.format("parquet").option("path", f"{folder}/rows"),
        folder,
        trigger,
    )


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of all batches committed by :func:`start_append_stream`."""
    return spark.read.parquet(literal_path(f"{folder}/rows"))


def start_merge_stream(
    stream: DataFrame,
    merge_fn: Callable[[DataFrame, int], None],
    folder: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``merge_fn`` with each batch's new or updated rows and its ID. A batch may be replayed on restart."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Materializing runs the streaming plan exactly once, committing its state even if a replay is skipped.
        # Read the batch back through the caller's session: the stream's session disables adaptive query
        # execution, which the merge's joins need in order to split skewed keys.
        with Workspace(stream.sparkSession) as workspace:
            merge_fn(workspace.keep(batch), batch_id)

    return _start_query(
        stream,
        stream.writeStream.outputMode("update").foreachBatch(merge_batch),
        folder,
        trigger,
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query with the state store defaults, set only temporarily as it copies the session config on start."""
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_SETTINGS[key])
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)
