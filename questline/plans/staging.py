"""Staging of Silver for the warehouse load, and the contract report over Gold.

``stage_silver`` snapshots what a warehouse promotion reads: active id-map
rows, both daily aggregates and the price snapshots, with upper-case column
names (the warehouse's identifier convention). Each staging table is
overwritten; an empty set is staged as an empty table, so a stale staging
table from an earlier run can never be promoted again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators import analytics, contracts
from questline.plans.platform import DEFAULT_AS_OF, Platform
from questline.session import fresh_folder
from questline.sources.lake import overwrite_table


def _upper(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(c.upper()) for c in df.columns])


def staging_sets(p: Platform) -> dict[str, DataFrame]:
    players = p.daily_players.select("steam_appid", "day", "avg_player_count", "max_player_count", F.col("samples").alias("observation_count"))
    viewers = p.daily_viewers.select("steam_appid", "day", "avg_viewer_count", "max_viewer_count", F.col("samples").alias("observation_count"))
    return {
        "GAME_MAPPING": p.mapping.filter("is_active").select("steam_appid", "unified_name", "developer", "genre", "twitch_game_id"),
        "DAILY_STATS": players,
        "DAILY_VIEWERS": viewers,
        "PRICE_SNAPSHOTS": p.price_snapshots.select(
            "steam_appid", "price_final", "price_initial", "discount_percent", "currency", "collected_at"
        ),
    }


def stage_silver(spark: SparkSession, folder: str, out_root: str) -> dict[str, int]:
    """Overwrite the four staging tables under ``out_root``; returns rows staged per table."""
    p = Platform(spark, folder)
    return {name: overwrite_table(spark, os.path.join(out_root, name), _upper(df)) for name, df in staging_sets(p).items()}


STAGED_DDL = (
    "TABLE_NAME string, STEAM_APPID bigint, UNIFIED_NAME string, DEVELOPER string, GENRE string, TWITCH_GAME_ID string, DAY date, "
    "AVG_PLAYER_COUNT decimal(12,2), MAX_PLAYER_COUNT bigint, AVG_VIEWER_COUNT decimal(12,2), MAX_VIEWER_COUNT bigint, OBSERVATION_COUNT bigint, "
    "PRICE_FINAL decimal(10,2), PRICE_INITIAL decimal(10,2), DISCOUNT_PERCENT smallint, CURRENCY string, COLLECTED_AT timestamp"
)


def staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the four tables into a new folder and return all their rows, each with its table's name."""
    out_root = fresh_folder(spark, "staging")
    rows = spark.createDataFrame([], STAGED_DDL)
    schema = rows.schema
    for name in stage_silver(spark, folder, out_root):
        rows = rows.unionByName(spark.read.parquet(os.path.join(out_root, name)).withColumn("TABLE_NAME", F.lit(name)), allowMissingColumns=True)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def gold_tables(p: Platform) -> dict[str, DataFrame]:
    return {
        "dim_games": p.dim,
        "dim_stores": p.stores,
        "fact_prices": p.prices,
        "fact_popularity_history": p.popularity,
        "v_popularity_dashboard": analytics.popularity_dashboard(p.popularity, p.dim),
    }


def run_contracts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 29 warehouse contracts over the Gold tables derived from the inputs."""
    return contracts.run_contracts(spark, gold_tables(Platform(spark, folder, as_of)))
