"""Where jobs that store tables put them, and how they replace them.

Stored tables live under the cluster's shared folder, the one named by
``spark.checkpoint.dir``.  A job never picks a machine-local folder itself: on
a cluster only a shared folder survives the loss of an executor or of the
machine that started the job.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that store tables")
    return root


def storage_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(shared_root(spark), "quaystone", *parts)


def source_scoped_path(spark: SparkSession, source: str, *parts: str, shape: str = "") -> str:
    """A storage folder private to one input location and one output shape.

    Jobs that keep progress (streams, incremental merges) must not mix the
    progress of two different inputs, nor resume into output of another
    layout, so their folder carries a digest of the input's path and of
    ``shape`` (for example the output schema as JSON).
    """
    digest = hashlib.sha1(f"{source}|{shape}".encode("utf-8")).hexdigest()[:16]
    return storage_path(spark, *parts, digest)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing what was there.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite); other days stay as they are.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
