"""Readers for the raw warehouse inputs.

Every raw table is a Parquet dataset named ``<base>/<table>.parquet``.  The
readers only build the scan; column pruning and filter push-down are left to
Catalyst, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw input table under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def read_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None,
                batch_bytes: int = 1 << 30) -> DataFrame:
    """One raw input table as a stream of Parquet files, in micro-batches of about ``batch_bytes``.

    Each micro-batch has a fixed cost, so their number follows the size of what landed and not the number of files.
    With ``files_per_batch`` they hold that many files instead.

    A table is normally a folder of files.  A table stored as one local file
    is streamed from its folder with a file-name filter, since a stream
    source must be a folder.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option(
        *(("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", batch_bytes)))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
