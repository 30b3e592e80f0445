"""Batch and streaming readers that load input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackpulse.sources.schemas import INPUT_TABLES, column_names


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return read_files(spark, table_path(data_dir, name), INPUT_TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    return stream_files(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file or an optionally partitioned directory."""
    return spark.read.schema(schema).parquet(path).select(*column_names(schema))


def stream_files(
    spark: SparkSession, path: str, schema: str, bytes_per_core: int = 512 << 20
) -> DataFrame:
    """Stream the Parquet files at ``path``, scaling the micro-batch size limit by core count."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option(
            "maxBytesPerTrigger", bytes_per_core * spark.sparkContext.defaultParallelism
        )
        .parquet(path)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
