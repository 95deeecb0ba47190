"""Tables backed by plain Parquet that commit one set of changes per batch.

Each batch publishes only its own changes under its batch ID, so write cost does not grow with the table and
replayed batches are detected and skipped. Readers resolve the latest change for each key (merge-on-read).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from herdpool.operators.skew import semi_join, spread, estimate_task_count
from herdpool.storage.files import literal_path
from herdpool.storage.versions import (
    Version,
    new_version,
    published_versions,
    version_label,
)

_SNAPSHOT = "snapshot"
_MAX_PUSHDOWN_VALUES = 256


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one version per batch."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        if not _has_batch(published_versions(self.spark, self.folder), batch_id):
            with new_version(self.spark, self.folder, number=batch_id) as path:
                df.write.parquet(path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        versions = [
            v
            for v in published_versions(self.spark, self.folder)
            if before is None or v.number < before
        ]
        return _scan_versions(self.spark, versions, self.schema)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, compacted into a full snapshot every ``snapshot_every`` batches."""

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 32

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table's state prior to batch ID ``before``.

        ``matching`` holds a prefix of the key columns and filters rows before any shuffle. ``where`` is pushed down
        to the scan, so once a row satisfies it, every later version of that row must satisfy it too.
        """
        versions = [
            v
            for v in published_versions(self.spark, self.folder)
            if before is None or v.number < before
        ]
        changes = self._changes(self._since_snapshot(versions))
        n_changes = changes.count() if versions else 0
        if where is not None:
            changes = changes.filter(where | (col("_kept") == lit(False)))
        return self._resolve(
            (
                changes
                if matching is None or not versions
                else _push_down_key_filter(changes, matching)
            ),
            n_changes,
        )

    def read_keys(self) -> DataFrame:
        """Read the keys of the current rows without scanning the value columns."""
        changes = self._changes(
            self._since_snapshot(published_versions(self.spark, self.folder))
        )
        is_live = F.max(when(col("_kept"), col("_batch"))) == F.max("_batch")
        by_key = spread(changes, changes.count(), self.keys).groupBy(*self.keys)
        return by_key.agg(is_live.alias("_kept")).filter("_kept").drop("_kept")

    def merge(
        self,
        batch_id: int,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        n_rows: int = 0,
    ) -> None:
        """Apply a batch idempotently: delete the keys in ``deletes``, then write ``upserts``.

        For large batches, pass the approximate total row count as ``n_rows`` to limit the rows sorted per task.
        """
        changes = upserts.select(*self._columns).withColumn("_kept", lit(True))
        if deletes is not None:
            tombstones = deletes.select(*self.keys).withColumn("_kept", lit(False))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._publish(batch_id, spread(changes, n_rows, self.keys), n_rows)

    def replace(self, batch_id: int, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace the stored ``old_rows`` with ``new_rows`` in one batch, writing only the differences."""
        values = struct(*self._values)
        old_values = old_rows.select(*self.keys, values.alias("was"))
        new_values = new_rows.select(*self.keys, values.alias("now"))
        diff = old_values.join(new_values, list(self.keys), "full").filter(
            ~col("was").eqNullSafe(col("now"))
        )
        self._publish(
            batch_id,
            diff.select(*self.keys, "now.*", col("now").isNotNull().alias("_kept")),
        )

    def superseded(self) -> list[str]:
        """Return the paths not needed by readers or a replay of the last batch, for a retention policy to expire."""
        prior_versions = published_versions(self.spark, self.folder)[:-1]
        obsolete = prior_versions[
            : len(prior_versions) - len(self._since_snapshot(prior_versions))
        ]
        return [path for version in obsolete for path in (version.marker, version.path)]

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _values(self) -> list[str]:
        return [name for name in self._columns if name not in self.keys]

    def _publish(self, batch_id: int, changes: DataFrame, n_rows: int = 0) -> None:
        versions = published_versions(self.spark, self.folder)
        if _has_batch(versions, batch_id):
            return
        batch_id_col = lit(batch_id).cast("bigint")
        active_versions = self._since_snapshot(versions)
        label = ""
        changes = changes.withColumn("_batch", batch_id_col)
        if len(active_versions) >= self.snapshot_every:
            existing_changes = self._changes(active_versions)
            n_rows += existing_changes.count()
            snapshot = self._resolve(existing_changes.unionByName(changes), n_rows)
            snapshot = snapshot.repartitionByRange(
                estimate_task_count(self.spark, n_rows), *self.keys
            )
            changes = snapshot.withColumns({"_kept": lit(True), "_batch": batch_id_col})
            label = _SNAPSHOT
        with new_version(self.spark, self.folder, label, number=batch_id) as path:
            changes.sortWithinPartitions(*self.keys).write.parquet(path)

    def _since_snapshot(self, versions: list[Version]) -> list[Version]:
        for index in reversed(range(len(versions))):
            if version_label(self.spark, versions[index]) == _SNAPSHOT:
                return versions[index:]
        return versions

    def _changes(self, versions: list[Version]) -> DataFrame:
        return _scan_versions(
            self.spark, versions, f"{self.schema}, _kept boolean, _batch bigint"
        )

    def _resolve(self, changes: DataFrame, n_changes: int) -> DataFrame:
        latest_change = max_by(
            struct("_kept", *self._values), struct("_batch", "_kept")
        )
        current = (
            spread(changes, n_changes, self.keys)
            .groupBy(*self.keys)
            .agg(latest_change.alias("last"))
            .filter("last._kept")
        )
        return current.select(*self.keys, "last.*").select(*self._columns)


def _push_down_key_filter(changes: DataFrame, matching: DataFrame) -> DataFrame:
    """Filter changes to the keys in ``matching``.

    Files are sorted by key, so when a batch touches few studies, an IN filter lets the scan skip the others.
    """
    leading_key = matching.columns[0]
    key_values = [
        row[0]
        for row in matching.select(leading_key)
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(key_values) <= _MAX_PUSHDOWN_VALUES:
        changes = changes.filter(col(leading_key).isin(key_values))
    return semi_join(changes, matching, matching.columns)


def _has_batch(versions: list[Version], batch_id: int) -> bool:
    """Return whether the batch is already committed.

    Spark only replays the last batch, so a higher version means the checkpoint was lost or rolled back.
    """
    if versions and versions[-1].number > batch_id:
        raise RuntimeError(
            f"{versions[-1].folder} is ahead of the stream's checkpoint."
        )
    return bool(versions) and versions[-1].number == batch_id


def _scan_versions(
    spark: SparkSession, versions: list[Version], schema: str
) -> DataFrame:
    df = spark.read.schema(schema).parquet(
        *(literal_path(version.path) for version in versions)
    )
    return df if versions else df.limit(0)
