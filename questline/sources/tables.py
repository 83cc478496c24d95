"""Reading the platform's input tables from a folder of Parquet tables.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files). Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever the operators use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the platform, by table name.
INPUT_TABLES = (
    "reponses_brutes",
    "topic_messages",
    "game_mapping",
    "watchlist",
    "twitch_catalog",
    "panel_candidates",
    "dim_games",
    "run_events",
    "metric_readings",
    "warehouse_metering",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """The table's path for ``readStream``, which takes a single file only from a pattern."""
    return os.path.join(folder, f"{name}.parque[t]")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one input table."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, f).game_mapping``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def replace(self, name: str, table: DataFrame) -> None:
        """Use ``table`` for the input table ``name`` from now on."""
        self._cache[name] = table

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
