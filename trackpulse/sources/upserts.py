"""A merge-on-read table whose upsert cost scales with the affected partitions."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from trackpulse.session import cached
from trackpulse.sources import filesystem
from trackpulse.sources.inputs import create_small_dataframe
from trackpulse.sources.schemas import column_names
from trackpulse.sources.tables import get_load_marker_dir

KEY_BUCKETS = 16


def key_bucket(key: str, num_buckets: int = KEY_BUCKETS) -> Column:
    """Return a hash bucket for rows with no timestamp. A table's bucket count must never change."""
    return pmod(xxhash64(key), lit(num_buckets))


@dataclass(frozen=True, eq=False)
class UpsertTable:
    """A table with one row per key, where each load writes only its changed rows as a delta.

    ``partition`` must map each key to a fixed numeric or date partition value. Reads merge a
    partition's deltas into its latest snapshot. Once a partition has ``snapshot_after`` deltas,
    the next load that changes it compacts just that partition into a new snapshot.

    Each load is a numbered version, committed by a single rename. Its manifest lists the versions
    that make up every partition, so the load history never needs to be listed. The table supports
    one writer at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition: Column
    snapshot_after: int = 30

    def upsert(
        self, df: DataFrame, load_name: str, retract: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``retract``, once per ``load_name``.

        Deletes are supported only if the partition can be derived from the key columns alone.
        """
        version = self._version_count()
        last_load_name, partition_versions = self._contents(version)
        if load_name == last_load_name or self._is_recorded(load_name):
            return
        # The latest manifest names its own load, so the marker can be deferred until the next load.
        if last_load_name is not None and not self._is_recorded(last_load_name):
            filesystem.write_json(
                self.spark, get_load_marker_dir(self.path, last_load_name), {}
            )

        changes = df.select(*column_names(self.schema), lit(False).alias("retracted"))
        if retract is not None:
            tombstones = retract.select(*self.key, lit(True).alias("retracted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        with cached(changes), filesystem.staged(
            self.spark, self._folder(version)
        ) as staging_dir:
            compactable = {
                name
                for name, versions in partition_versions.items()
                if len(versions) > self.snapshot_after
            }
            output_df = changes
            if to_compact := compactable and compactable & self._partitions_of(changes):
                existing_df = self._read(
                    {name: partition_versions.pop(name) for name in to_compact}
                )
                output_df = changes.union(
                    self._without(existing_df, changes).select("*", lit(False))
                )
            output_df.withColumns(
                {
                    "version": lit(version).cast("bigint"),
                    "part": self.partition.cast("string"),
                }
            ).hint("rebalance", "part").write.partitionBy("part").parquet(staging_dir)
            for partition_dir in filesystem.subfolders(self.spark, staging_dir):
                partition_versions.setdefault(
                    partition_dir.removeprefix("part="), []
                ).append(version)
            manifest = {"load": load_name, "layers": partition_versions}
            filesystem.write_json(self.spark, f"{staging_dir}/_contents.json", manifest)

    def read(self, partition_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the current row for each key, optionally pruning by ``partition_filter``."""
        _, partition_versions = self._contents(self._version_count())
        return self._read(
            {
                name: partition_versions[name]
                for name in filter(partition_filter, partition_versions)
            }
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the current rows of every partition that a row of ``df`` maps to."""
        return self.read(self._partitions_of(df).__contains__)

    def _read(self, partition_versions: Mapping[str, Sequence[int]]) -> DataFrame:
        if not partition_versions:
            return create_small_dataframe(self.spark, [], self.schema)
        columns = column_names(self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, retracted boolean, version bigint"
        )
        partition_paths = [
            [f"{self._folder(version)}/part={name}" for version in versions]
            for name, versions in partition_versions.items()
        ]
        df = reader.parquet(*[snapshot for snapshot, *_ in partition_paths]).select(
            *columns, "retracted"
        )
        if delta_paths := [path for _, *deltas in partition_paths for path in deltas]:
            changes = (
                reader.parquet(*delta_paths)
                .groupBy(*self.key)
                .agg(max_by(struct(*df.columns), "version").alias("newest"))
                .select("newest.*")
            )
            df = self._without(df, changes).union(changes)
        return df.filter(~col("retracted")).select(*columns)

    def _without(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in self.key
        ]
        return df.alias("old").join(changes.alias("new"), join_condition, "left_anti")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            name
            for (name,) in df.select(self.partition.cast("string")).distinct().collect()
        }

    def _contents(self, version_count: int) -> tuple[str | None, dict[str, list[int]]]:
        """Return the latest load name and each partition's versions (snapshot, then deltas)."""
        if not version_count:
            return None, {}
        manifest_path = f"{self._folder(version_count - 1)}/_contents.json"
        manifest = filesystem.read_json(self.spark, manifest_path)
        return manifest["load"], manifest["layers"]

    def _version_count(self) -> int:
        """Find the first unused version by binary search, as version numbers have no gaps."""

        def is_unused(version: int) -> bool:
            return not filesystem.exists(self.spark, self._folder(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)

    def _is_recorded(self, load_name: str) -> bool:
        return filesystem.exists(self.spark, get_load_marker_dir(self.path, load_name))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"
