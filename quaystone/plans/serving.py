"""Serving tables with a declared key, and the key check that guards them.

A report is published as a catalog table stored under the shared folder; the
key is declared on the table as the ``serving.key`` property.  Publishing
replaces the table (or, for date-keyed reports, only the partitions of the
dates being published), and the key is then checked on the stored copy.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.sources import storage


def unique_key_check(df: DataFrame, key: Sequence[str], check_id: str = "KEY-01") -> DataFrame:
    """One row: rows, key values held by more than one row, rows with a NULL key part, passed.

    Grouping by the key combines map-side, so the check costs one shuffle of
    distinct keys whatever the table size.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    out = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
    )
    return out.select(
        F.lit(check_id).alias("check_id"), "rows", "duplicate_keys", "null_keys",
        ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("passed"),
    )


def _table_name(domain: str, name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", f"serving_{domain}_{name}")


def publish(spark: SparkSession, df: DataFrame, domain: str, name: str, key: Sequence[str],
            partition_by: Sequence[str] | None = None) -> DataFrame:
    """Stores ``df`` as the serving table ``serving_<domain>_<name>`` with its key declared.

    Without ``partition_by`` the table is replaced; with it only the
    partitions present in ``df`` are.  Returns the stored table.
    """
    path = storage.storage_path(spark, "serving", domain, name)
    table = _table_name(domain, name)
    storage.replace_table(df, path, list(partition_by) if partition_by else None)
    # The table is external, so dropping it touches no file; a new entry follows the current folder and columns.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('serving.key' = '{','.join(key)}')")
    spark.catalog.refreshTable(table)
    return spark.read.parquet(path)


def stored(spark: SparkSession, domain: str, name: str) -> DataFrame:
    """The stored copy of a published serving table."""
    return spark.read.parquet(storage.storage_path(spark, "serving", domain, name))


def publish_all(spark: SparkSession, reports: dict[str, tuple[DataFrame, list[str]]], domain: str,
                partition_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Publishes each report and returns ``(table_name, row_count, key_ok)`` per report."""
    rows = []
    for name, (df, key) in reports.items():
        parts = (partition_by or {}).get(name)
        copy = publish(spark, df, domain, name, key, parts)
        check = unique_key_check(copy, key)
        rows.append(check.select(F.lit(name).alias("table_name"), F.col("rows").alias("row_count"),
                                 F.col("passed").alias("key_ok")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def declared_key(spark: SparkSession, domain: str, name: str) -> list[str]:
    """The key declared on a published serving table."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {_table_name(domain, name)}").collect()}
    return props.get("serving.key", "").split(",")
