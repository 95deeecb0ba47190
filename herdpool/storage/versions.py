"""Atomic, versioned publishing of job output.

Each run writes to a new version folder and, on success, creates a commit marker with the same name::

    <folder>/v00000001-3fa85f64/...
    <folder>/v00000002-9c1d07be/...
    <folder>/_published/v00000001-3fa85f64

Readers use the latest version with a marker (version 1 above). Incomplete runs are therefore never visible, a
rerun replaces all output atomically, and a job can read the version it is replacing. Data is never renamed, which
makes this safe on object stores, and never deleted: see :func:`superseded_version_paths`.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from herdpool.session import run_concurrently
from herdpool.storage import files

_MARKERS = "_published"
_VERSION_NAME = re.compile(r"v([0-9]+)-[0-9a-f]+")


class Version(NamedTuple):
    """The output of a single run in a versioned folder."""

    number: int
    folder: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def marker(self) -> str:
        return f"{self.folder}/{_MARKERS}/{self.name}"


def all_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all versions in a folder, including unpublished ones, oldest first."""
    return _parse_versions(folder, files.list_names(spark, folder))


def published_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the published versions in a folder, oldest first."""
    return _parse_versions(folder, files.list_names(spark, f"{folder}/{_MARKERS}"))


def current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest published version, or ``None`` if there is none."""
    return max(published_versions(spark, folder), default=None)


def current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return version.path


def version_label(spark: SparkSession, version: Version) -> str:
    """Read the label from a version's commit marker."""
    return files.read_text(spark, version.marker)


def superseded_version_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a batch job's older versions, published or not, for a retention policy to expire.

    Do not use this for streaming tables, whose versions are incremental.
    """
    current = current_version(spark, folder)
    return [
        version.path
        for version in all_versions(spark, folder)
        if current and version.number < current.number
    ]


@contextmanager
def new_version(
    spark: SparkSession, folder: str, label: str = "", number: int | None = None
) -> Iterator[str]:
    """Yield the path of a new version and publish it if the block exits without an error."""
    if number is None:
        existing = all_versions(spark, folder)
        number = existing[-1].number + 1 if existing else 1
    version = Version(number, folder, f"v{number:08d}-{uuid.uuid4().hex[:8]}")
    yield version.path
    files.create_text(spark, version.marker, label)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.literal_path(path))


def write_tables(tables: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Run :func:`write_table` concurrently for each table, writing to ``<path>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    written = run_concurrently(
        spark, lambda name: write_table(tables[name], f"{path}/{name}"), tables
    )
    return dict(zip(tables, written))


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Atomically publish tables as the next version of a folder and read them back."""
    with new_version(next(iter(tables.values())).sparkSession, folder) as path:
        return write_tables(tables, path)


def read_published(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from the latest published version of a folder."""
    return spark.read.parquet(
        files.literal_path(f"{current_path(spark, folder)}/{table_name}")
    )


def _parse_versions(folder: str, names: Sequence[str]) -> list[Version]:
    matches = filter(None, map(_VERSION_NAME.fullmatch, names))
    return sorted(Version(int(match[1]), folder, match[0]) for match in matches)
