"""Versioned Parquet tables for incremental and streaming jobs, with one directory per version.

A version is committed when its write completes and is immutable afterwards. As a result, an
interrupted write leaves the table unchanged, writing a version is idempotent, and a retried job
can read the table as it was before that version.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from forgelake.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    sparse_lookup_join,
)
from forgelake.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    SUCCESS_MARKER,
    join_path,
    list_complete_dirs,
    estimate_size_bytes,
    is_write_complete,
    is_missing_or_empty,
    materialize,
    list_names,
    get_scan_sizes,
    scratch_scope,
    write_folder,
    write_text,
)
from forgelake.sources.tables import create_local_df

# Compact when at least SOME_CHANGE_SETS change sets add up to this fraction of the snapshot size,
# or when there are MANY_CHANGE_SETS regardless of size.
COMPACTION_THRESHOLD = 0.25
SOME_CHANGE_SETS = 8
MANY_CHANGE_SETS = 512
BUCKET_BYTES = 128 << 20


class AppendTable:
    """An append-only table stored as directories `version=0`, `version=1` and so on."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = _as_struct(schema)

    def versions(self, before: int | None = None) -> list[int]:
        """List the committed versions in ascending order."""
        dir_names = list_complete_dirs(self.spark, self.folder)
        committed = sorted(int(name.removeprefix("version=")) for name in dir_names)
        return [version for version in committed if before is None or version < before]

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return is_write_complete(self.spark, self.path(version))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was before a given version."""
        return self.read_versions(self.versions(before)).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the `version` column."""
        return self.read_folders([self.path(version) for version in versions])

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given version or partition directories, including the `version` column."""
        schema = StructType(list(self.schema)).add("version", "long")
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*folders).select(*schema.names)

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows as the given or next version, unless it exists, and return its stored rows."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        if not self.has(version):
            write_folder(
                rows.to(self.schema),
                self.path(version),
                partition_by,
                HIGH_COMPRESSION_CODEC,
            )
        return self.read_versions([version]).drop("version")

    def append_partition(
        self, rows: DataFrame, version: int, column: str, value: int
    ) -> None:
        """Like `append`, but write the version as a single partition, which avoids a sort."""
        if not self.has(version):
            version_dir = self.path(version)
            partition_dir = join_path(version_dir, f"{column}={value}")
            write_folder(
                rows.to(self.schema).drop(column),
                partition_dir,
                codec=HIGH_COMPRESSION_CODEC,
            )
            write_text(self.spark, join_path(version_dir, SUCCESS_MARKER), "")

    def path(self, version: int) -> str:
        """Return a version's directory if it is committed, otherwise the path to write it to.

        Partial output from a failed write is left in place. Each retry adds a leading zero to the
        version number to get a new directory.
        """
        for attempt in itertools.count():
            folder = join_path(self.folder, f"version={'0' * attempt}{version}")
            if is_write_complete(self.spark, folder) or is_missing_or_empty(
                self.spark, folder
            ):
                return folder


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for the incoming keys.

    A write stores only the incoming rows, as a change set on top of the latest snapshot, so its
    cost scales with the change rather than the table. Once the change sets are large enough to
    justify a rewrite, they are compacted into a new snapshot. Key matching is null-safe.

    Each version is hash-partitioned by key into enough buckets to keep each below `BUCKET_BYTES`,
    so looking up a few keys reads only a few buckets regardless of table size. A version's n
    buckets are numbered from n, a power of two, so the bucket count can be derived from their names.

    Bucketing costs a shuffle for each large version, with no benefit to jobs that always scan the
    full table. With `bucketed=False`, rows are written without a shuffle into a single bucket of
    many files.

    Set `unique` if no write contains duplicate keys. A read can then use a change set's keys without
    deduplicating them, and need not scan the snapshot for hot keys. This only affects read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucketed: bool = True,
        unique: bool = False,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.bucketed = bucketed
        self.unique = unique
        self.schema = _as_struct(schema).toNullable()
        storage_schema = (
            StructType(list(self.schema))
            .add("is_removed", "boolean")
            .add("bucket", "long")
        )
        self._snapshots = AppendTable(
            spark, join_path(folder, "snapshots"), storage_schema
        )
        self._changes = AppendTable(spark, join_path(folder, "changes"), storage_schema)

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        return sorted({*self._snapshots.versions(), *self._changes.versions()})

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return self._changes.has(version) or self._snapshots.has(version)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        eager: bool = False,
    ) -> DataFrame:
        """Read the table, optionally as it was before a given version.

        With `matching`, only the buckets and rows for its keys are read. Rows unaffected by any
        change set are never shuffled. An `eager` read materializes the affected rows up front,
        which avoids repeated snapshot scans (see `sparse_lookup_join`).
        """
        snapshot_versions, change_versions = self._layers(before)
        lookup_keys = None
        if snapshot_versions and matching is not None:
            lookup_keys = materialize_for_size_estimate(
                matching.select(self._key()).distinct()
            )

        rows = self._read_layer(self._snapshots, snapshot_versions, lookup_keys, eager)
        if change_versions:
            changes_df = self._read_layer(self._changes, change_versions, lookup_keys)
            latest_df = changes_df.groupBy("_key").agg(
                F.max("version").alias("version")
            )
            if len(change_versions) > 1:
                latest_df = materialize_for_size_estimate(latest_df)
                changes_df = lookup_join(
                    changes_df, latest_df, latest_df.columns, "left_semi"
                )
            elif self.unique:
                latest_df = changes_df
            changed_keys = latest_df.select("_key")
            skew_source = changed_keys if self.unique else None
            unchanged_df = sparse_lookup_join(
                rows, changed_keys, ["_key"], "left_anti", skew_source, eager=eager
            )
            rows = unchanged_df.unionByName(changes_df)
        return self._visible(rows)

    def read_unmerged(self) -> DataFrame:
        """Scan the table without merging, for estimating key skew. May include superseded rows."""
        snapshot_versions, change_versions = self._layers(None)
        rows = self._snapshots.read_versions(snapshot_versions).union(
            self._changes.read_versions(change_versions)
        )
        return self._visible(rows)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        removing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows for their keys, unless the version exists.

        Existing rows for the keys in `removing` are deleted even if no new row has those keys.
        Returns the rows written in this version.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        snapshot_versions, change_versions = self._layers(version)
        layer = self._changes if snapshot_versions else self._snapshots
        with scratch_scope(self.spark):
            self._store(layer, rows, version, removing)
            if snapshot_versions and self._is_worth_folding(
                snapshot_versions, [*change_versions, version]
            ):
                self._store(self._snapshots, self.read(before=version + 1), version)
        return self._visible(layer.read_versions([version]))

    def update(self, rows: DataFrame) -> None:
        """Like `replace`, but skip empty input so that a no-op rerun creates no new version."""
        with scratch_scope(self.spark):
            rows = materialize(rows.to(self.schema), "changes", HIGH_COMPRESSION_CODEC)
            if not rows.isEmpty():
                self.replace(rows)

    def _key(self) -> Column:
        key_cols = [
            col(key).cast(self.schema[key].dataType).alias(key) for key in self.keys
        ]
        return struct(*key_cols).alias("_key")

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.where(isnull("is_removed")).select(*self.schema.names)

    def _store(
        self,
        layer: AppendTable,
        rows: DataFrame,
        version: int,
        removing: DataFrame | None = None,
    ) -> None:
        if layer.has(version):
            return
        rows = rows.to(self.schema)
        if removing is not None:
            tombstones = removing.select(*self.keys, lit(True).alias("is_removed"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        size_bytes = estimate_size_bytes(rows) if self.bucketed else 0
        if size_bytes >= BUCKET_BYTES:
            # A snapshot is about as large as its sources, but a change set may be far smaller.
            scan_sizes = get_scan_sizes(rows)
            if len(scan_sizes) == 1 or (scan_sizes and layer is self._snapshots):
                size_bytes = min(size_bytes, sum(scan_sizes))
            else:
                rows = materialize(rows, "version")
                size_bytes = estimate_size_bytes(rows)
        n_buckets = 1 << (size_bytes // BUCKET_BYTES).bit_length()
        if n_buckets == 1:
            layer.append_partition(rows, version, "bucket", 1)
        else:
            rows = rows.withColumn(
                "bucket", n_buckets + _hash_bucket(self._key(), n_buckets)
            )
            layer.append(
                rows.hint("rebalance", "bucket"), version, partition_by=["bucket"]
            )

    def _read_layer(
        self,
        layer: AppendTable,
        versions: list[int],
        lookup_keys: DataFrame | None,
        eager: bool = False,
    ) -> DataFrame:
        if lookup_keys is None:
            return layer.read_versions(versions).select("*", self._key())
        bucket_by_path = {
            join_path(layer.path(version), name): int(name.removeprefix("bucket="))
            for version in versions
            for name in list_names(self.spark, layer.path(version), "bucket=*")
        }
        bucket_counts = {
            1 << bucket.bit_length() - 1 for bucket in bucket_by_path.values()
        }
        max_buckets, offsets = max(bucket_counts, default=1), [(0,)]
        if max_buckets > 1:
            offsets = (
                lookup_keys.select(_hash_bucket(col("_key"), max_buckets))
                .distinct()
                .collect()
            )
        target_buckets = {
            count + offset % count for count in bucket_counts for (offset,) in offsets
        }
        rows = layer.read_folders(
            [
                path
                for path, bucket in bucket_by_path.items()
                if bucket in target_buckets
            ]
        )
        keyed_df = rows.select("*", self._key())
        return sparse_lookup_join(
            keyed_df, lookup_keys, ["_key"], "left_semi", eager=eager
        )

    def _is_worth_folding(
        self, snapshot_versions: list[int], change_versions: list[int]
    ) -> bool:
        if len(change_versions) < SOME_CHANGE_SETS:
            return False
        change_bytes = estimate_size_bytes(self._changes.read_versions(change_versions))
        snapshot_bytes = estimate_size_bytes(
            self._snapshots.read_versions(snapshot_versions)
        )
        return (
            change_bytes >= snapshot_bytes * COMPACTION_THRESHOLD
            or len(change_versions) >= MANY_CHANGE_SETS
        )

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the versions of the latest snapshot, if any, and of the change sets after it."""
        snapshot_versions = self._snapshots.versions(before)[-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            version
            for version in self._changes.versions(before)
            if version > base_version
        ]


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _hash_bucket(key: Column, limit: int) -> Column:
    return pmod(xxhash64(key), lit(limit))
