"""The event topic, backed by a Kafka cluster or a directory of Parquet files.

Both backends return rows with the schema ``schemas.MESSAGES``, so jobs can use either.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from trackpulse.functions.times import as_utc
from trackpulse.operators.sizing import repartition_for_parallelism
from trackpulse.sources import filesystem
from trackpulse.sources.inputs import read_files, stream_files, table_path
from trackpulse.sources.schemas import MESSAGES, PARTITION_BITS
from trackpulse.sources.tables import AppendTable


@dataclass(frozen=True)
class ConsumerGroup:
    """A named live consumer that checkpoints its progress in ``folder``.

    On first start it skips all existing messages, or those logged before ``joined_at`` if set.
    """

    name: str
    folder: str
    joined_at: datetime | None = None


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all retained messages. Commits no offsets, so live consumers are unaffected."""
        return self._load(
            self.spark.read, startingOffsets="earliest", endingOffsets="latest"
        )

    def stream(self) -> DataFrame:
        """Stream messages from the earliest retained offset."""
        return self._load(self.spark.readStream, startingOffsets="earliest")

    def tail(self, group: ConsumerGroup) -> DataFrame:
        """Stream the messages published since ``group`` joined."""
        start_options = {"startingOffsets": "latest"}
        if group.joined_at:
            start_options = {
                "startingTimestamp": str(
                    int(as_utc(group.joined_at).timestamp() * 1000)
                ),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return self._load(
            self.spark.readStream, **start_options, **{"kafka.group.id": group.name}
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``msg_value`` as a message without a key."""
        writer = messages.select(col("msg_value").alias("value")).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader, **position: str) -> DataFrame:
        # Split offset ranges across tasks so that a skewed partition is read in parallel.
        parallelism_options = {
            "minPartitions": str(self.spark.sparkContext.defaultParallelism)
        }
        options = {
            "subscribe": self.name,
            **parallelism_options,
            **position,
            **self._connection(),
        }
        records = reader.format("kafka").options(**options).load()
        return records.select(
            col("partition").cast("bigint").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            "topic",
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            col("timestamp").alias("logged_at"),
        )


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet files, such as a dump of a Kafka topic.

    Publishing writes to at most ``partitions`` partitions, regardless of the input's partitioning.
    """

    spark: SparkSession
    path: str
    name: str = "track-events"
    partitions: int = 1 << PARTITION_BITS

    def __post_init__(self) -> None:
        if not 1 <= self.partitions <= 1 << PARTITION_BITS:
            raise ValueError(f"A topic has from 1 to {1 << PARTITION_BITS} partitions.")

    @classmethod
    def in_data_folder(cls, spark: SparkSession, data_dir: str) -> FileTopic:
        """Return the topic stored as ``topic_messages`` in ``data_dir``."""
        return cls(spark, table_path(data_dir, "topic_messages"))

    def read(self) -> DataFrame:
        """Read all messages."""
        return read_files(self.spark, self.path, MESSAGES)

    def stream(self) -> DataFrame:
        """Stream all existing and future messages."""
        return repartition_for_parallelism(
            stream_files(self.spark, self.path, MESSAGES), sized_like=self.read()
        )

    def tail(self, group: ConsumerGroup) -> DataFrame:
        """Stream the messages after each partition's latest offset at the time ``group`` joined."""
        offsets_path = f"{group.folder}/joined_offsets"
        if not filesystem.exists(self.spark, offsets_path):
            prior_messages = self.read()
            if group.joined_at:
                prior_messages = prior_messages.filter(
                    col("logged_at") < as_utc(group.joined_at)
                )
            latest_offsets = prior_messages.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("joined_after")
            )
            with filesystem.staged(self.spark, offsets_path) as staging_dir:
                latest_offsets.write.parquet(staging_dir)
        return (
            self.stream()
            .join(self.spark.read.parquet(offsets_path), "msg_partition", "left")
            .filter(
                col("joined_after").isNull() | (col("msg_offset") > col("joined_after"))
            )
            .drop("joined_after")
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``msg_value`` as a message without a key; each task writes one partition."""
        table = AppendTable(self.spark, self.path, MESSAGES)
        next_offset = table.read().agg(F.max("msg_offset") + 1).first()[0] or 0
        partition_id = spark_partition_id().cast("bigint")
        row_in_partition = monotonically_increasing_id() - shiftleft(partition_id, 33)
        records = messages.coalesce(self.partitions).select(
            partition_id.alias("msg_partition"),
            (row_in_partition + next_offset).alias("msg_offset"),
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            current_timestamp().alias("logged_at"),
        )
        table.append(records, uuid.uuid4().hex)


Topic = KafkaTopic | FileTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a Kafka topic for ``kafka://HOST:PORT/NAME``, or a file topic for any other path."""
    if location.startswith("kafka://"):
        servers, name = location.removeprefix("kafka://").rsplit("/", 1)
        return KafkaTopic(spark, servers, name)
    return FileTopic(spark, location)
