"""Collections of keyed documents, stored as Parquet with a variant column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    shiftright,
    try_parse_json,
    when,
)

from trackpulse.operators.sizing import repartition_for_write
from trackpulse.session import cached
from trackpulse.sources import filesystem
from trackpulse.sources.tables import publish_partitions

MESSAGE_KEY = ("msg_partition", "msg_offset")
PREDICTION_KEY = ("prediction_id",)

# Ranges of about a million consecutive ids are assigned to block partitions round-robin.
_RUN_BITS = 20
_NUM_BLOCKS = 256


@dataclass(frozen=True)
class DocumentCollection:
    """Insert-only collection that keeps the first ``document`` written for each integer ``key``.

    Documents are stored as variants, so nested and undeclared fields can be queried by path, and
    an explicit null is distinct from a missing field. Text that cannot be parsed as a variant,
    such as JSON with duplicate keys, is stored in ``unparsed`` instead.

    Documents are partitioned into blocks by the last key column. Since offsets and ids increase
    over time, deduplicating a load scans the keys of a few blocks rather than the whole collection.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]

    def append(self, df: DataFrame, load_id: str) -> None:
        """Insert the JSON ``document`` of each row whose key is not already in the collection."""
        publish_partitions(self.spark, self.path, load_id, partial(self._write_new, df))

    def read(self) -> DataFrame:
        """Read the key columns, ``document`` and ``unparsed``. A missing collection is empty."""
        return self._read(range(_NUM_BLOCKS))

    def _write_new(self, df: DataFrame, output_dir: str) -> None:
        id_col = col(self.key[-1])
        block = pmod(shiftright(id_col, _RUN_BITS), lit(_NUM_BLOCKS))
        with cached(df.select(*self.key, "document")) as batch_df:
            blocks, min_id, max_id = batch_df.agg(
                collect_set(block), F.min(id_col), F.max(id_col)
            ).first()
            existing_keys = (
                self._read(blocks)
                .filter(id_col.between(min_id, max_id))
                .select(*self.key)
            )
            new_df = batch_df.dropDuplicates(list(self.key)).join(
                existing_keys, list(self.key), "left_anti"
            )
            document = try_parse_json("document")
            repartition_for_write(new_df.withColumn("block", block), "block").select(
                *self.key,
                document.alias("document"),
                when(document.isNull(), col("document")).alias("unparsed"),
                "block",
            ).write.partitionBy("block").parquet(output_dir)

    def _read(self, blocks: Sequence[int]) -> DataFrame:
        types = {
            **dict.fromkeys(self.key, "bigint"),
            "document": "variant",
            "unparsed": "string",
        }
        requested = {f"block={block}" for block in blocks}
        partitions = [
            name
            for name in filesystem.subfolders(self.spark, self.path)
            if name in requested
        ]
        reader = self.spark.read.schema(", ".join(map(" ".join, types.items())))
        return reader.parquet(*[f"{self.path}/{name}" for name in partitions])
