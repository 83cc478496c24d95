"""Reference-data jobs and queries: watchlist, id map, Twitch ids and the candidate panel."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators import catalog, quality
from questline.plans.platform import DEFAULT_AS_OF, Platform
from questline.session import checkpoint_root, fresh_folder
from questline.sources.lake import overwrite_table
from questline.sources.runlog import RunLog

KEEP_DIVISOR = 7
EXCLUDE_DIVISOR = 11


def load_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.load_watchlist(Platform(spark, folder).tables.watchlist)


def check_watchlist(spark: SparkSession, watchlist: DataFrame, out_root: str) -> DataFrame:
    """The rule report; the logged run is a failed one when a rule fails, and the watchlist must not be used then."""
    checkpoint_root(spark)
    with RunLog(spark, os.path.join(out_root, "run_events")).run("validate_watchlist") as run:
        report = quality.validate_watchlist(watchlist).checkpoint()
        failed = [r.rule for r in report.filter("not passed").collect()]
        run.error = "watchlist rules failed: " + ", ".join(failed) if failed else None
    return report


def validate_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return check_watchlist(spark, Platform(spark, folder).tables.watchlist, fresh_folder(spark, "watchlist"))


def run_seed_game_mapping(spark: SparkSession, folder: str, out_root: str, as_of: str = DEFAULT_AS_OF) -> str:
    """Write the upserted id map and the entries set aside, log the run, and return the path of the id map."""
    p = Platform(spark, folder, as_of)
    path = os.path.join(out_root, "game_mapping")
    with RunLog(spark, os.path.join(out_root, "run_events")).run("seed_game_mapping") as run:
        entries, aside = catalog.usable_entries(p.tables.watchlist)
        set_aside = overwrite_table(spark, os.path.join(out_root, "entries_set_aside"), aside)
        run.records_in = entries.count() + set_aside
        run.records_written = overwrite_table(spark, path, catalog.seed_game_mapping(p.tables.watchlist, p.mapping, p.as_of))
    return path


def seed_game_mapping(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bring the id map up to date with the watchlist and return it as written."""
    return spark.read.parquet(run_seed_game_mapping(spark, folder, fresh_folder(spark, "game-mapping"), as_of))


def run_seed_twitch_ids(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Write the id map with resolved live-stream ids, log candidates and resolved titles, and return how each was resolved."""
    p = Platform(spark, folder)
    checkpoint_root(spark)
    with RunLog(spark, os.path.join(out_root, "run_events")).run("seed_twitch_ids") as run:
        resolved = catalog.seed_twitch_ids(p.mapping, p.tables.twitch_catalog).checkpoint()
        ids = resolved.select("steam_appid", F.col("twitch_game_id").alias("_new"))
        updated = p.mapping.join(ids, "steam_appid").withColumn("twitch_game_id", F.col("_new"))
        overwrite_table(spark, os.path.join(out_root, "game_mapping"), updated.select(*catalog.MAPPING_COLUMNS))
        run.records_in = p.mapping.filter(F.col("is_active") & F.col("twitch_game_id").isNull()).count()
        run.records_written = resolved.filter("resolved_by is not null").count()
    return resolved


def seed_twitch_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve missing live-stream ids, write the id map and return how each title was resolved."""
    return run_seed_twitch_ids(spark, folder, fresh_folder(spark, "twitch-ids"))


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    cands = Platform(spark, folder).tables.panel_candidates
    keep = cands.filter(F.col("steam_appid") % KEEP_DIVISOR == 0).select("steam_appid")
    exclude = cands.filter(F.col("steam_appid") % EXCLUDE_DIVISOR == 0).select("steam_appid")
    return catalog.build_panel(cands, keep, exclude)


def write_panel_watchlist(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write the admitted titles as watchlist documents to a new folder ``path`` and return all verdicts."""
    checkpoint_root(spark)
    panel = _panel(spark, folder).checkpoint()
    catalog.panel_as_watchlist(panel).write.option("maxRecordsPerFile", 1).json(path)
    return panel


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the candidates and write the watchlist; keep = ids divisible by 7, exclude = ids divisible by 11."""
    return write_panel_watchlist(spark, folder, fresh_folder(spark, "panel"))


def panel_profile(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.panel_profile(_panel(spark, folder))
