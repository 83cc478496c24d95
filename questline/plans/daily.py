"""The daily run on stored tables: promote what is new, then monitor, without reading old messages.

The promotion remembers the last offset it brought in from each partition of
the topics. A run takes the messages beyond, stores them, and rewrites only the
facts that they change. Integrity verdicts are kept per day, so a run checks
the days it touched and still reports a bad row of an older one. Each game's last
facts are kept too: the leaderboard needs no others. Monitoring reads the hourly
summaries and verdicts that these runs maintain.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.functions.time import as_timestamp, parse_instant
from questline.operators import analytics, gold, monitoring, quality, stats
from questline.plans.gold import PROMOTION_COMPONENT, GoldPaths, GateError, promote_messages
from questline.plans.monitoring import metric_rows
from questline.plans.platform import DEFAULT_AS_OF, Platform
from questline.session import checkpoint_root, fresh_folder
from questline.sources.lake import merge_table, overwrite_table, path_exists, read_or_none, touched_values
from questline.sources.runlog import RunLog
from questline.streaming.ingest import IngestPaths, stored_table
from questline.streaming.summaries import RecentEvents, summary_table

SOURCE = ["topic", "partition"]
RUN_CUTS = ("2026-03-29T00:00:00+00:00",)


def new_messages(spark: SparkSession, messages: DataFrame, offsets_path: str) -> tuple[DataFrame, DataFrame]:
    """The messages beyond the offsets promoted so far, and the last offset of each partition among them.

    Messages that arrive while the run is under way are left to the next one.
    """
    done = read_or_none(spark, offsets_path)
    ends = messages.groupBy(*SOURCE).agg(F.max("offset").alias("last_offset"))
    if done is None:
        ends = ends.withColumn("_done", F.lit(None).cast("bigint"))
    else:
        ends = ends.join(done.groupBy(*SOURCE).agg(F.max("last_offset").alias("_done")), SOURCE, "left")
    ends = ends.filter("_done is null or last_offset > _done").checkpoint()  # a row for each partition of a topic
    new = messages.join(ends, SOURCE).filter("offset <= last_offset and (_done is null or offset > _done)")
    return new.select(messages.columns), ends.drop("_done")


def refresh_verdicts(spark: SparkSession, paths: GoldPaths, days: list) -> None:
    """Check the facts of ``days`` again and store the verdicts, one row per day."""
    facts = spark.read.parquet(paths.popularity).filter(F.col("day").isin(days))
    verdicts = quality.day_verdicts(facts, spark.read.parquet(paths.dim_games))
    replace = lambda current, new: new.withColumn("_change", F.lit("updated"))
    merge_table(spark, paths.verdicts, verdicts, ["day"], replace, partition_by="day", check_unique=False)


def refresh_tails(spark: SparkSession, paths: GoldPaths, days: list) -> None:
    """Bring the stored last facts of each game in line with the facts of ``days``.

    A late fact takes its place among them or is older than all of them. Only
    the first run reads the whole history.
    """
    facts = spark.read.parquet(paths.popularity).select(*gold.POPULARITY_COLUMNS)
    tails = read_or_none(spark, paths.tails)
    if tails is not None:
        fresh = facts.filter(F.col("day").isin(days))
        facts = tails.join(fresh.select(*gold.POPULARITY_KEY), gold.POPULARITY_KEY, "left_anti").unionByName(fresh)
    overwrite_table(spark, paths.tails, analytics.last_facts(facts).select(*gold.POPULARITY_COLUMNS))


def promote_arrivals(spark: SparkSession, p: Platform, silver: IngestPaths, paths: GoldPaths) -> DataFrame:
    """Promote the messages that arrived since the last run; return the facts inserted or updated.

    Titles that are new to the dimension also get the facts of their earlier
    events. Offsets are remembered last: a run that failed is simply repeated.
    Violated checks, those of older days included, mark the run as failed.
    """
    checkpoint_root(spark)
    log = RunLog(spark, paths.runs)
    with log.run(PROMOTION_COMPONENT) as run:
        messages, ends = new_messages(spark, p.tables.topic_messages, paths.offsets)
        old = read_or_none(spark, paths.dim_games)
        dim = gold.merge_dim_games(p.tables.dim_games if old is None else old, p.mapping, p.as_of)
        overwrite_table(spark, paths.dim_games, quality.enforce(dim, quality.dim_games_rules(), "dim_games"))
        added: list = []
        if old is not None:
            known = read_or_none(spark, paths.titles)
            fresh = spark.read.parquet(paths.dim_games).select("game_id", "steam_appid")
            if known is not None:  # unless the first run failed
                fresh = fresh.join(known.select("game_id"), "game_id", "left_anti")
            fresh = fresh.checkpoint()
            if not fresh.isEmpty():
                events = stored_table(spark, silver).join(fresh, "steam_appid", "left_semi")
                added = touched_values(events.select(F.to_date("collected_at").alias("day")), "day")
        changed, report, counts, days = promote_messages(spark, messages, p.mapping, silver, paths, added)
        if days and path_exists(spark, paths.popularity):  # also after a run that failed once its facts were written
            refresh_verdicts(spark, paths, days)
            refresh_tails(spark, paths, days)
        overwrite_table(spark, paths.titles, spark.read.parquet(paths.dim_games).select("game_id").distinct())
        ends.write.mode("append").parquet(paths.offsets)
        run.records_in, run.records_written = counts["read"], report.inserted + report.updated
        run.error = failed_verdicts(spark, paths)
    log.compact()
    return changed


def failed_verdicts(spark: SparkSession, paths: GoldPaths) -> str | None:
    """The violated checks over all days, from the stored verdicts."""
    verdicts = read_or_none(spark, paths.verdicts)
    if verdicts is None:
        raise GateError("no facts: nothing was ever promoted")
    sums = verdicts.agg(*[F.sum(c).alias(c) for c in quality.DAY_CHECKS]).first().asDict()
    broken = [f"{name} ({n})" for name, n in sums.items() if n]
    return "integrity checks failed: " + ", ".join(broken) if broken else None


def stored_indicators(spark: SparkSession, silver: IngestPaths, paths: GoldPaths, mapping: DataFrame, run_events: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """The monitored indicators from summaries, verdicts and the events of the last 24 hours."""
    now, instant = as_timestamp(as_of), parse_instant(as_of)
    last_days = stored_table(spark, silver, [instant.date().fromordinal(instant.toordinal() - n) for n in (0, 1)])
    recent = RecentEvents(summary_table(spark, silver.summaries), last_days, now)
    ledger = monitoring.run_ledger(run_events)
    return {
        "freshness": recent.freshness(),
        "completeness": recent.completeness(mapping),
        "latency": stats.latency(last_days, now),
        "gold_lag": quality.stored_gold_lag(spark.read.parquet(paths.verdicts), spark.read.parquet(paths.dim_games), now),
        "failed": monitoring.failed_runs(ledger, now).agg(F.count(F.lit(1)).alias("n")),
        "silent": monitoring.silent_components(spark, ledger, now).agg(F.count(F.lit(1)).alias("n")),
    }


# ------------------------------------------------------------ queries (spark, folder)


def _promoted(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> tuple[Platform, IngestPaths, GoldPaths]:
    """Promote the folder's topic in two runs, as if its messages had arrived between them."""
    root = fresh_folder(spark, "daily")
    silver, paths = IngestPaths(os.path.join(root, "silver")), GoldPaths(os.path.join(root, "gold"))
    p = Platform(spark, folder, as_of)
    arrived = p.tables.topic_messages
    for cut in (*RUN_CUTS, None):
        p.tables.replace("topic_messages", arrived if cut is None else arrived.filter(F.col("timestamp") < as_timestamp(cut)))
        promote_arrivals(spark, p, silver, paths)
    return p, silver, paths


def promote_by_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The popularity fact after two daily runs that each read only new messages."""
    _, _, paths = _promoted(spark, folder)
    return spark.read.parquet(paths.popularity).select(*gold.POPULARITY_COLUMNS)


def leaderboard_from_tails(spark: SparkSession, folder: str) -> DataFrame:
    """The genre leaderboard after the daily runs, from each game's last facts alone."""
    _, _, paths = _promoted(spark, folder)
    return analytics.genre_leaderboard(spark.read.parquet(paths.tails), spark.read.parquet(paths.dim_games))


def metrics_from_summaries(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The six monitored indicators after the daily runs, without reading their messages again."""
    p, silver, paths = _promoted(spark, folder, as_of)
    return metric_rows(stored_indicators(spark, silver, paths, p.mapping, p.tables.run_events, as_of))
