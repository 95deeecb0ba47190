"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# These settings are optional and do not affect query results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every expression costs more than planning a wide query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tables have few partitions, so let each task keep a writer open per partition and skip the default pre-write sort.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("herdpool").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so small jobs can use cores left idle by large ones.

    Results preserve the order of ``items``. With ``limit=1``, jobs run sequentially and stop at the first failure.
    """
    if limit == 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(limit) as thread_pool:
        # Wrap once per item, because each job needs its own copy of the caller's job group and tags.
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
