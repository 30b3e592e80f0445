"""JSON Lines storage: the raw archive, the compacted daily archive and plain exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    substring,
)

from trackpulse.sources import filesystem
from trackpulse.sources.inputs import create_small_dataframe
from trackpulse.sources.tables import get_load_dir, publish_partitions

FILES_PER_WINDOW = 5

# Lengths of the ISO timestamp prefixes that identify the day and the 60-second window.
_DAY_PREFIX_LENGTH = 10
_WINDOW_PREFIX_LENGTH = 16
_UNDATED = "undated"


@dataclass(frozen=True)
class RawArchive:
    """JSON Lines archive of documents, grouped into 60-second ``ingestion_timestamp`` windows.

    The archive is partitioned by ingestion day. Each append writes a window's lines contiguously
    to at most ``files_per_window`` files. Windows in a backlog share files, so that catching up
    does not create thousands of small files.
    """

    spark: SparkSession
    path: str
    files_per_window: int = FILES_PER_WINDOW

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the ``document`` column, unless ``load_id`` has already been written."""
        window = substring("ingestion_timestamp", 1, _WINDOW_PREFIX_LENGTH)
        shard = pmod(F.hash("msg_partition", "msg_offset"), lit(self.files_per_window))
        lines = (
            df.withColumn("day", substring(window, 1, _DAY_PREFIX_LENGTH))
            .repartition(window, shard)
            .sortWithinPartitions("day", "ingestion_timestamp")
            .select("day", "document")
        )
        publish_partitions(
            self.spark, self.path, load_id, lines.write.partitionBy("day").text
        )

    def read(self) -> DataFrame:
        """Read all archived lines."""
        return read_lines(self.spark, self.path)


@dataclass(frozen=True)
class JsonExport:
    """Export of documents to JSON files. ``documents_per_file=1`` writes one file per document."""

    spark: SparkSession
    path: str
    documents_per_file: int | None = None

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the ``document`` column, unless ``load_id`` has already been written."""
        load_dir = get_load_dir(self.path, load_id)
        if filesystem.exists(self.spark, load_dir):
            return
        writer = df.select("document").write.option(
            "maxRecordsPerFile", self.documents_per_file or 0
        )
        with filesystem.staged(self.spark, load_dir) as staging_dir:
            writer.text(staging_dir)

    def read(self) -> DataFrame:
        """Read all exported lines."""
        return read_lines(self.spark, self.path)


@dataclass(frozen=True)
class DailyArchive:
    """Archive compacted into a few large files per day, with a partition for undated lines.

    Each write creates a generation that supersedes the days it contains. Superseded files are no
    longer read but are not deleted, so a failed write cannot lose a day's data.
    """

    spark: SparkSession
    path: str

    def replace_days(self, lines: DataFrame) -> None:
        """Replace the partition of each ``ingestion_date`` in ``lines`` with its ``line_text``."""
        day = coalesce(col("ingestion_date").cast("string"), lit(_UNDATED))
        # Rebalancing splits a large day into advisory-size files and keeps a small day in one file.
        by_day = lines.select(day.alias("day"), "line_text").hint("rebalance", "day")
        generations = self._generations()
        next_generation = int(generations[-1].split("=")[1]) + 1 if generations else 0
        with filesystem.staged(
            self.spark, f"{self.path}/generation={next_generation:06d}"
        ) as staging_dir:
            by_day.write.partitionBy("day").text(staging_dir, lineSep="\n")

    def current_folders(self) -> list[str]:
        """Return each day's partition directory from the latest generation that contains it."""
        latest_dir_by_day = {
            day: f"{self.path}/{generation}/{day}"
            for generation in self._generations()
            for day in filesystem.subfolders(self.spark, f"{self.path}/{generation}")
        }
        return sorted(latest_dir_by_day.values())

    def read(self) -> DataFrame:
        """Read ``ingestion_date`` and ``line_text`` from the latest generation of each day."""
        day_dirs = self.current_folders()
        if not day_dirs:
            return create_small_dataframe(
                self.spark, [], "ingestion_date date, line_text string"
            )
        reader = self.spark.read.schema("line_text string, generation int, day string")
        lines = reader.option("basePath", self.path).text(day_dirs, lineSep="\n")
        return lines.select(
            col("day").try_cast("date").alias("ingestion_date"), "line_text"
        )

    def _generations(self) -> list[str]:
        names = filesystem.subfolders(self.spark, self.path)
        return [name for name in names if name.startswith("generation=")]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line_text`` for every line under ``path``.

    Files are read as plain text, so a truncated line does not affect other lines.
    For a ``DailyArchive``, only the latest generation of each day is read.
    """
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], "file_name string, line_text string")
    return _read_text_blocks(spark, path).drop("block")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add ``line_number``. Large files are numbered block by block."""
    lines = _read_text_blocks(spark, path)
    block_key = ["file_name", "block"]
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    line_offsets = (
        lines.groupBy(*block_key)
        .count()
        .select(*block_key, (running_count - col("count")).alias("before"))
    )
    line_in_block = row_number().over(
        Window.partitionBy(*block_key).orderBy("read_order")
    )
    return (
        lines.withColumn("read_order", monotonically_increasing_id())
        .join(line_offsets, block_key)
        .select(
            "file_name",
            (col("before") + line_in_block).alias("line_number"),
            "line_text",
        )
    )


def _read_text_blocks(spark: SparkSession, path: str) -> DataFrame:
    input_paths = DailyArchive(spark, path).current_folders() or path
    return spark.read.text(input_paths, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )
