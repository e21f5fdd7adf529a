"""Merge-on-read upserts on plain Parquet, with a write cost that scales with the change rather than the table.

Each commit writes a new ``revision=N`` folder, and a key's current rows come from the latest revision
that contains it. A revision becomes visible once its folder is complete, and rewriting the same number
overwrites it. Commits are therefore atomic for readers, and retried writes are idempotent.

To keep reads cheap, every 16 revisions are compacted into a ``rollup=N``, every 16 of those into a
larger one, and so on.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longstop import schemas
from longstop.sources import storage
from longstop.sources.tables import conform_to_schema, empty_table, write_table

_REVISION = "revision="
_ROLLUP = "rollup="
_BUCKET = "bucket"


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer versioned table at ``path``. Rows are upserted by their ``key`` columns.

    A null key fails the commit, and a missing revision fails the read. Keys that have no useful
    order, such as names, should be hashed into ``buckets`` so that lookups can prune most buckets.

    If ``keeps_history`` is false, a writer deletes the folders it created once a rollup covers them.
    Deletion is delayed by one rollup so that in-flight reads can finish.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    rollup_every: int = 16
    first_revision: int = 0
    buckets: int = 0
    keeps_history: bool = True

    def last_revision(self) -> int:
        """Return the latest complete revision number, or -1 if there is none."""
        last = storage.find_latest_complete(self.spark, self.path, _REVISION)
        return -1 if last is None else last

    def commit(
        self, revision: int, rows: DataFrame, replaced: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` as the next revision or a retry of the latest, replacing all earlier rows with their keys.

        Keys that are in ``replaced`` but have no new rows are deleted. Returns the rows as written.
        """
        if self.last_revision() > revision:
            raise ValueError(
                f"{self.path} is already past revision {revision}. Was a stream's checkpoint lost?"
            )
        if revision > 0 and revision % self.rollup_every == 0:
            self._roll_up(revision - 1)
        entries = conform_to_schema(rows, self.schema).withColumn(
            "_is_row", F.lit(True)
        )
        if replaced is not None:
            tombstones = replaced.select(*self.key, F.lit(False).alias("_is_row"))
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        versioned_entries = entries.withColumn(
            "_revision", F.lit(revision).cast("long")
        )
        return self._rows(self._write(versioned_entries, _REVISION, revision))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the snapshot at revision ``as_of``, which defaults to the latest."""
        folders = self._folders(self.last_revision() if as_of is None else as_of)
        entries = self._entries(folders)
        return self._rows(self._latest(entries) if len(folders) > 1 else entries)

    def lookup(self, keys: DataFrame, as_of: int) -> DataFrame:
        """Return the rows at revision ``as_of`` that match ``keys``, a DataFrame of one or more leading key columns.

        The scan is pruned to those keys' buckets, or to their min/max range if the table is not bucketed.
        Live matches have similar ids and timestamps, so for a live feed this skips nearly all of the table.
        """
        folders = self._folders(as_of)
        if not folders:
            return empty_table(self.spark, self.schema)
        if self.buckets:
            entries = self._entries(
                folders,
                {row[0] for row in keys.select(self._bucket()).distinct().collect()},
            )
        else:
            entries = self._entries(folders)
            key_ranges = keys.agg(
                *(
                    F.array(F.min(name), F.max(name)).alias(name)
                    for name in keys.columns
                )
            )
            # Collect via Arrow so that timestamps keep their time zone and don't shift at DST transitions.
            for name, (min_value, max_value) in (
                key_ranges.toArrow().to_pylist()[0].items()
            ):
                entries = entries.filter(F.col(name).between(min_value, max_value))
        return self._rows(self._latest(entries.join(keys, keys.columns, "left_semi")))

    def _roll_up(self, last: int) -> None:
        folders = self._folders(last, first=last - self._span(last) + 1)
        if len(folders) > 1:
            self._write(self._latest(self._entries(folders)), _ROLLUP, last)
        if not self.keeps_history:
            self._expire(last - self.rollup_every)

    def _expire(self, last: int) -> None:
        retained_folders = self._folders(last)
        for prefix in (_REVISION, _ROLLUP):
            for revision in storage.list_folder_numbers(self.spark, self.path, prefix):
                if (
                    revision <= last
                    and self._folder(prefix, revision) not in retained_folders
                ):
                    storage.remove_if_owned(self.spark, self._folder(prefix, revision))

    def _span(self, last: int) -> int:
        """Return the number of revisions covered by a rollup ending at ``last``."""
        span = 1
        while (last + 1) % (span * self.rollup_every) == 0:
            span *= self.rollup_every
        return span

    def _folders(self, last: int, first: int = 0) -> list[str]:
        """Return the fewest complete folders that cover revisions ``first`` through ``last``."""
        folders = []
        while last >= max(first, self.first_revision):
            is_rolled_up = self._span(last) > 1 and storage.is_complete(
                self.spark, self._folder(_ROLLUP, last)
            )
            folders.append(self._folder(_ROLLUP if is_rolled_up else _REVISION, last))
            if not storage.is_complete(self.spark, folders[-1]):
                raise FileNotFoundError(
                    f"Revision {last} of {self.path} is missing or was not written to the end"
                )
            last -= self._span(last) if is_rolled_up else 1
        return folders

    def _entries(
        self, folders: list[str], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        if self.buckets:
            folders = [
                storage.join(folder, f"{_BUCKET}={bucket_id}")
                for folder in folders
                for bucket_id in storage.list_folder_numbers(
                    self.spark, folder, f"{_BUCKET}="
                )
                if bucket_ids is None or bucket_id in bucket_ids
            ]
        schema = schemas.extend(
            self.schema, _is_row=schemas.BOOLEAN, _revision=schemas.LONG
        )
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_table(self.spark, schema)
        )

    def _latest(self, entries: DataFrame) -> DataFrame:
        latest_revisions = entries.groupBy(*self.key).agg(
            F.max("_revision").alias("_revision")
        )
        return entries.join(
            latest_revisions, [*self.key, "_revision"], "left_semi"
        ).select(*entries.columns)

    def _rows(self, entries: DataFrame) -> DataFrame:
        return entries.filter("_is_row").select(*self.schema.names)

    def _write(self, entries: DataFrame, prefix: str, revision: int) -> DataFrame:
        folder = self._folder(prefix, revision)
        if not self.keeps_history:
            storage.register_owned_folder(self.spark, folder)
        null_checks = {
            name: F.coalesce(
                name, F.raise_error(f"Null {name} in the key of {self.path}")
            )
            for name in self.key
        }
        if self.buckets:
            bucketed = (
                entries.withColumns(null_checks)
                .withColumn(_BUCKET, self._bucket())
                .hint("rebalance", _BUCKET)
            )
            write_table(
                bucketed.sortWithinPartitions(_BUCKET, *self.key), folder, _BUCKET
            )
        else:
            # Apply the null checks last so that Spark can skip the sort for already sorted input.
            write_table(
                entries.sortWithinPartitions(*self.key).withColumns(null_checks), folder
            )
        return self._entries([folder])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(self.buckets))

    def _folder(self, prefix: str, revision: int) -> str:
        return storage.join(self.path, f"{prefix}{revision}")
