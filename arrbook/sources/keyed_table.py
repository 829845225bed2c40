"""Merge-on-read upserts and deletes on plain Parquet, for incrementally updated tables."""

import math
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from arrbook.functions.frames import join_null_safe, union_by_name
from arrbook.functions.numbers import sum_columns
from arrbook.sources import files

TOMBSTONE_COLUMN = "is_removed"
BUCKETS_SETTING = "spark.arrbook.keyedTable.buckets"
DEFAULT_BUCKETS = 16

_CHANGES, _SNAPSHOTS = "changes", "snapshots"

# A partition directory: (changes or snapshots, version, bucket subdirectory or "" if the table is unbucketed).
_Part = tuple[str, int, str]


class KeyedTable:
    """A versioned table with one row per key. Versions are numbered consecutively from 0.

    Each version stores only the changed rows, so commit cost scales with the changes rather than the table
    size. Reads merge later versions onto the latest snapshot, which is taken every ``snapshot_every``
    versions. A version becomes visible once Spark writes its ``_SUCCESS`` marker: readers never see a
    partial commit, and the single writer recovers by committing the same version again.

    With ``bucket_by``, a subset of the key columns, rows are hash-partitioned into buckets. A lookup then reads
    only the buckets for its keys, and only changed buckets are merged on read or rewritten in a snapshot.
    The first commit fixes the bucket count from ``spark.arrbook.keyedTable.buckets``.

    ``cluster_by`` optionally names a date or month column to sort files by, so that lookups of recent rows can
    skip older row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: Sequence[str],
        cluster_by: str | None = None,
        snapshot_every: int = 50,
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.cluster_by = cluster_by
        self.snapshot_every = snapshot_every
        self.bucket_by = list(bucket_by)

    @classmethod
    def starting_from(
        cls,
        location: str,
        initial_df: DataFrame,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> "KeyedTable":
        """Open the table at ``location``, committing ``initial_df`` as version 0 if it has no versions yet."""
        table = cls(
            initial_df.sparkSession,
            location,
            initial_df.schema,
            key,
            bucket_by=bucket_by,
        )
        if table.latest_version() < 0:
            table.commit(0, initial_df)
        return table

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 before the first commit."""
        return next(self._complete(_CHANGES), -1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, by default the latest. Version -1 is the empty table."""
        base_parts, delta_parts = self._parts(
            self.latest_version() if version is None else version
        )
        changed_buckets = {bucket for _, _, bucket in delta_parts}
        df = self._scan([part for part in base_parts if part[2] not in changed_buckets])
        if delta_parts:
            df = df.union(
                self._merged(
                    [part for part in base_parts if part[2] in changed_buckets],
                    delta_parts,
                )
            )
        return self._present(df)

    def lookup(
        self, version: int, keys_df: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Return the rows as of a version that match ``keys_df`` (non-null key columns, including ``bucket_by``).

        Bucket pruning and a semi join on the scan mean that a small batch neither reads nor shuffles the whole
        table. ``where`` is an additional scan filter. Once it is true for a key, it must also be true for all
        later versions of that key.
        """
        base_parts, delta_parts = self._parts(version)
        parts = base_parts + delta_parts
        if self.bucket_by and parts:
            buckets = {
                f"bucket={row[0]}"
                for row in keys_df.select(self._bucket()).distinct().collect()
            }
            parts = [part for part in parts if part[2] in buckets]
        df = self._scan(parts) if where is None else self._scan(parts).filter(where)
        df = df.join(keys_df, keys_df.columns, "left_semi")
        # Repartition by the lookup columns so that callers grouping by them can reuse this shuffle.
        return self._present(
            self._last_per_key(df.repartition(*keys_df.columns)) if delta_parts else df
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        return self._present(self._scan(self._parts_of(_CHANGES, version)))

    def commit(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. Rows where ``is_removed`` is true delete their key."""
        latest = self.latest_version()
        if version not in (latest, latest + 1):
            raise ValueError(
                f"{self.location} is at version {latest} and cannot take version {version}"
            )
        self._write(_CHANGES, version, df)
        if version and version % self.snapshot_every == 0:
            # The latest version may still be recommitted, so snapshot the previous one.
            self._take_snapshot(version - 1)

    def add(self, version: int, increments: DataFrame) -> None:
        """Add ``increments`` to the previous version's values by key and commit the updated totals."""
        previous_df = self.read(version - 1).withColumn("is_increment", F.lit(False))
        combined_df = increments.withColumn("is_increment", F.lit(True)).unionByName(
            previous_df
        )
        measures = [name for name in self.schema.names if name not in self.key]
        totals = combined_df.groupBy(*self.key).agg(
            *sum_columns(*measures), F.max("is_increment").alias("is_changed")
        )
        self.commit(version, totals.filter("is_changed"))

    def _take_snapshot(self, version: int) -> None:
        """Compact the changed buckets. New tombstones are kept so that an emptied bucket still has a directory."""
        if next(self._complete(_SNAPSHOTS), 0) < version:
            base_parts, delta_parts = self._parts(version)
            changed_buckets = {bucket for _, _, bucket in delta_parts}
            self._write(
                _SNAPSHOTS,
                version,
                self._merged(
                    [part for part in base_parts if part[2] in changed_buckets],
                    delta_parts,
                ),
            )

    def _parts(self, version: int) -> tuple[list[_Part], list[_Part]]:
        """Return each bucket's latest snapshot partition as of a version, and the subsequent change partitions."""
        if version < 0:
            return [], []
        snapshots = [
            (_SNAPSHOTS, v) for v in self._complete(_SNAPSHOTS) if v <= version
        ]
        base_versions = [(_CHANGES, 0), *reversed(snapshots)]
        base_by_bucket = {
            part[2]: part for base in base_versions for part in self._parts_of(*base)
        }
        delta_versions = range(base_versions[-1][1] + 1, version + 1)
        return list(base_by_bucket.values()), [
            part for v in delta_versions for part in self._parts_of(_CHANGES, v)
        ]

    def _parts_of(self, kind: str, version: int) -> list[_Part]:
        if not self.bucket_by:
            return [(kind, version, "")]
        names = files.list_entry_names(self.spark, self._folder(kind, version))
        return [(kind, version, name) for name in names if name.startswith("bucket=")]

    def _merged(self, base_parts: list[_Part], delta_parts: list[_Part]) -> DataFrame:
        changes_df = self._scan(delta_parts)
        base_df = self._scan(base_parts).filter(~F.col(TOMBSTONE_COLUMN))
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.union(
            self._last_per_key(changes_df)
            if len({part[1] for part in delta_parts}) > 1
            else changes_df
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(*self.schema.names)

    def _last_per_key(self, changes_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        return (
            changes_df.withColumn("age", version_rank)
            .filter(F.col("age") == 1)
            .drop("age")
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.bucket_by), F.lit(self._buckets))

    @cached_property
    def _buckets(self) -> int:
        """The bucket count, persisted in the name of an empty marker file."""
        for name in files.list_entry_names(self.spark, self.location):
            if name.startswith("buckets="):
                return int(name.removeprefix("buckets="))
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        files.write_text(
            self.spark, files.join(self.location, f"buckets={num_buckets}"), ""
        )
        return num_buckets

    def _parallelism(self) -> int:
        shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions", None)
        return int(shuffle_partitions or self.spark.sparkContext.defaultParallelism)

    def _folder(self, kind: str, version: int, bucket: str = "") -> str:
        return files.join(self.location, kind, f"version={version}", bucket)

    def _complete(self, kind: str) -> Iterator[int]:
        """Yield the versions that have a ``_SUCCESS`` marker, newest first."""
        names = files.list_entry_names(self.spark, files.join(self.location, kind))
        versions = [
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        ]
        for version in sorted(versions, reverse=True):
            if files.exists(
                self.spark, files.join(self._folder(kind, version), "_SUCCESS")
            ):
                yield version

    def _scan(self, parts: Collection[_Part]) -> DataFrame:
        schema = StructType(
            [*self.schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        scans = []
        for kind in sorted({part[0] for part in parts}):
            reader = self.spark.read.schema(schema).option(
                "basePath", files.join(self.location, kind)
            )
            scans.append(
                reader.parquet(
                    *(self._folder(*part) for part in parts if part[0] == kind)
                ).drop("bucket")
            )
        if scans:
            return union_by_name(scans)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return (
            self.spark.range(1)
            .select(*null_columns, F.lit(0).alias("version"))
            .limit(0)
        )

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        is_tombstone = (
            F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
            if TOMBSTONE_COLUMN in df.columns
            else F.lit(False)
        )
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        df = df.select(*columns, is_tombstone.alias(TOMBSTONE_COLUMN))
        partition_columns = []
        if self.bucket_by:
            # The shuffle uses the same hash, so with a multiple of the bucket count each task writes only one bucket.
            num_partitions = self._buckets * math.ceil(
                self._parallelism() / self._buckets
            )
            df = df.repartition(num_partitions, *self.bucket_by).withColumn(
                "bucket", self._bucket()
            )
            partition_columns = ["bucket"]
        if self.cluster_by:
            df = df.sortWithinPartitions(*partition_columns, self.cluster_by)
        writer = (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(partition_columns)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(kind, version)
        )
