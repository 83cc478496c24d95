"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from questline.session import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read again: smaller than a checkpoint, and as safe."""
    path = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, column: str, buckets: int, label: str) -> DataFrame:
    """``df`` written once in ``buckets`` by the hash of ``column``: grouping by it later moves none of these rows.

    The table's name leaves the catalog at once; its files stay in the shared folder.
    """
    spark, name = df.sparkSession, f"{label}_{uuid.uuid4().hex}".replace("-", "_")
    df.write.format("parquet").option("compression", "zstd").option("path", fresh_folder(spark, label)).bucketBy(buckets, column).sortBy(column).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows
