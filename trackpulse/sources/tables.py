"""Output tables with idempotent writes, so a job can retry after a crash without duplicating rows.

Every write is a named *load*. It is staged and then renamed into place, and a load that is already
committed is skipped. Files are never modified or deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from trackpulse.functions.documents import with_parsed_document
from trackpulse.operators.sizing import repartition_for_write
from trackpulse.sources import filesystem
from trackpulse.sources.inputs import read_files, create_small_dataframe
from trackpulse.sources.schemas import column_names

log = logging.getLogger(__name__)

# Spark's partition value for rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Sink(Protocol):
    """A destination that accepts rows in named loads."""

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append ``df`` as the load ``load_name``."""


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per load, created on the first write."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append the schema's columns from ``df``, unless ``load_name`` is already committed."""
        load_dir = get_load_dir(self.path, load_name)
        if not filesystem.exists(self.spark, load_dir):
            with filesystem.staged(self.spark, load_dir) as staging_dir:
                df.select(*column_names(self.schema)).write.parquet(staging_dir)

    def read(self, load_name: str | None = None) -> DataFrame:
        """Read all rows, or those of a single load. A missing table reads as empty."""
        path = self.path if load_name is None else get_load_dir(self.path, load_name)
        if not filesystem.exists(self.spark, path):
            return create_small_dataframe(self.spark, [], self.schema)
        return read_files(self.spark, path, self.schema)


@dataclass(frozen=True, eq=False)
class DatePartitionedTable:
    """An append-only table partitioned by ``day``. All loads share the partition directories."""

    spark: SparkSession
    path: str
    schema: str
    day: Column

    def append(self, df: DataFrame, load_name: str) -> list[str]:
        """Append the schema's columns from ``df`` once per load and return its partition names."""
        dated_df = df.select(*column_names(self.schema), self.day.alias("day"))
        writer = repartition_for_write(dated_df, "day").write.partitionBy("day")
        return publish_partitions(self.spark, self.path, load_name, writer.parquet)

    def read(self, load_name: str | None = None) -> DataFrame:
        """Read all rows, or those of one load, with ``day``. A missing table reads as empty."""
        if load_name is None:
            return self._read(filesystem.subfolders(self.spark, self.path))
        partitions = _read_load_partitions(self.spark, self.path, load_name)
        existing = [
            name
            for name in partitions
            if filesystem.exists(self.spark, f"{self.path}/{name}")
        ]
        return self._read(existing, f"{_get_file_prefix(load_name)}*")

    def read_days(
        self, day_filter: Callable[[str], bool], undated: bool = False
    ) -> DataFrame:
        """Read the ISO dates matching ``day_filter``, without listing files in other partitions."""
        days = (
            name.partition("=")[2]
            for name in filesystem.subfolders(self.spark, self.path)
        )
        selected_days = [
            day
            for day in days
            if (undated if day == NULL_PARTITION else day_filter(day))
        ]
        return self._read([f"day={day}" for day in selected_days])

    def hand_over(
        self, target: DatePartitionedTable, day_filter: Callable[[str], bool]
    ) -> list[str]:
        """Move the partitions matching ``day_filter`` to ``target`` and return their ISO dates.

        ``target`` must have the same structure and be on the same file system. Files are renamed
        without being read, so each row is in exactly one table even if the move is interrupted.
        The loads that wrote the rows remain marked as committed in this table.
        """
        spark = self.spark
        partitions = filesystem.subfolders(spark, self.path)
        if filesystem.files(spark, self.path) or not all(
            n.startswith("day=") for n in partitions
        ):
            raise ValueError(f"{self.path} is not a table with a folder per day.")
        source_uri, target_uri = (
            f"{filesystem.qualify_path(spark, table.path)}/" for table in (self, target)
        )
        if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
            raise ValueError(f"{self.path} and {target.path} must be separate folders.")
        if urlsplit(source_uri)[:2] != urlsplit(target_uri)[:2]:
            raise ValueError(
                f"{self.path} and {target.path} must be on the same file system."
            )
        days = (name.removeprefix("day=") for name in partitions)
        days_to_move = [
            day for day in days if day != NULL_PARTITION and day_filter(day)
        ]
        return [day for day in days_to_move if self._move_day(day, target)]

    def _move_day(self, day: str, target: DatePartitionedTable) -> bool:
        source_dir, target_dir = (f"{table.path}/day={day}" for table in (self, target))
        file_names = filesystem.files(self.spark, source_dir)
        if filesystem.exists(self.spark, target_dir):
            for name in file_names:
                filesystem.move(
                    self.spark, f"{source_dir}/{name}", f"{target_dir}/{name}"
                )
        else:
            filesystem.move(self.spark, source_dir, target_dir)
        return bool(file_names)

    def _read(self, partitions: Sequence[str], file_glob: str = "*") -> DataFrame:
        schema = f"{self.schema}, day date"
        if not partitions:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, pathGlobFilter=file_glob
        )
        return reader.parquet(*[f"{self.path}/{name}" for name in partitions])


@dataclass(frozen=True)
class DocumentConnector:
    """A sink that writes to a document database or other external store via its Spark connector.

    Each JSON ``document`` is written with its ``fields`` as typed columns, its full text to
    preserve unknown keys, and an ``_id`` built from the row's ``key`` columns. A retried load is
    written again with the same ids, so retries are idempotent if the store upserts by id.
    """

    format: str
    key: Sequence[str]
    fields: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, load_name: str) -> None:
        """Write the documents in ``df`` to the store."""
        documents = with_parsed_document(
            df, col("document"), f"struct<{self.fields}>"
        ).select(
            concat_ws(":", *self.key).alias("_id"),
            "document.*",
            col("document_text").alias("document"),
        )
        documents.write.format(self.format).options(**self.options).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class BestEffortSink:
    """A sink wrapper that logs write failures instead of failing the job."""

    sink: Sink
    description: str

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append ``df``, logging and suppressing any error other than job cancellation."""
        try:
            self.sink.append(df, load_name)
        except Exception as error:
            # A cancelled write means the job is shutting down; re-raise so the load is retried.
            if "SPARK_JOB_CANCELLED" in str(error):
                raise
            log.exception("Load %s did not reach the %s", load_name, self.description)


def escape_path_segment(name: str) -> str:
    """Percent-encode ``name`` for use as a single path segment."""
    return quote(name, safe="")


def get_load_dir(path: str, load_name: str) -> str:
    """Return the directory for one load of an append-only output."""
    return f"{path}/load={escape_path_segment(load_name)}"


def publish_partitions(
    spark: SparkSession, path: str, load_name: str, write_fn: Callable[[str], None]
) -> list[str]:
    """Merge the partition directories written by ``write_fn`` into ``path``, once per load.

    A single rename commits the load, and its files are then moved into place. Readers may see a
    partial load meanwhile; a retry moves the remaining files. Returns the directory names.
    """
    marker_dir = get_load_marker_dir(path, load_name)
    if not filesystem.exists(spark, marker_dir):
        with filesystem.staged(spark, marker_dir) as staging_dir:
            write_fn(staging_dir)
            manifest = {"folders": filesystem.subfolders(spark, staging_dir)}
            filesystem.write_json(spark, f"{staging_dir}/_contents.json", manifest)
    partitions = _read_load_partitions(spark, path, load_name)
    for partition in partitions:
        for name in filesystem.files(spark, f"{marker_dir}/{partition}"):
            target_name = _get_file_prefix(load_name) + name.removeprefix("part-")
            filesystem.move(
                spark,
                f"{marker_dir}/{partition}/{name}",
                f"{path}/{partition}/{target_name}",
            )
    return partitions


def get_load_marker_dir(path: str, load_name: str) -> str:
    """Return a load's hidden commit marker path, sharded 256 ways to keep listings small."""
    return f"{path}/_loads/{_hash_load_name(load_name)[:2]}/{escape_path_segment(load_name)}"


def _read_load_partitions(spark: SparkSession, path: str, load_name: str) -> list[str]:
    manifest_path = f"{get_load_marker_dir(path, load_name)}/_contents.json"
    if not filesystem.exists(spark, manifest_path):
        return []
    return filesystem.read_json(spark, manifest_path)["folders"]


def _get_file_prefix(load_name: str) -> str:
    return f"part-{_hash_load_name(load_name)}-"


def _hash_load_name(load_name: str) -> str:
    return hashlib.sha256(load_name.encode()).hexdigest()[:20]
