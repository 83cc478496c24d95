"""Gold jobs and serving queries over one folder of inputs.

``promote`` is the daily promotion job: gate on source events, merge the
game and store dimensions, upsert popularity and price facts (rewriting only
the day partitions they touch), check integrity and log the run. The query
functions take ``(spark, folder)`` and return DataFrames; the serving ones
read the same lazily derived Gold tables the job writes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.functions.time import as_date, as_timestamp
from questline.operators import analytics, events, gold, quality, stats
from questline.plans.platform import DEFAULT_AS_OF, Platform
from questline.session import checkpoint_root, fresh_folder
from questline.sources.lake import WriteReport, merge_table, overwrite_table, read_or_none, touched_values
from questline.sources.runlog import RunLog
from questline.streaming.ingest import IngestPaths, ingest_batch, stored_table

PROMOTION_COMPONENT = "snowpark_promotion"
FIRST_DAY = "2026-03-01"
LAST_DAY = "2026-03-31"
LATE_CUTOFF = "2026-03-29T12:00:00+00:00"


class GateError(RuntimeError):
    """The promotion gate refused to run: no source events for the day."""


class IntegrityError(RuntimeError):
    """Integrity checks failed after a promotion."""


@dataclass
class GoldPaths:
    root: str

    def __post_init__(self):
        self.dim_games = os.path.join(self.root, "dim_games")
        self.dim_stores = os.path.join(self.root, "dim_stores")
        self.popularity = os.path.join(self.root, "fact_popularity_history")
        self.prices = os.path.join(self.root, "fact_prices")
        self.verdicts = os.path.join(self.root, "popularity_verdicts")
        self.tails = os.path.join(self.root, "popularity_tails")
        self.offsets = os.path.join(self.root, "promoted_offsets")
        self.titles = os.path.join(self.root, "promoted_titles")
        self.runs = os.path.join(self.root, "run_events")


@dataclass
class PromotionReport:
    day: str | None
    events: int = 0
    dim_games: int = 0
    popularity: WriteReport = field(default_factory=WriteReport)
    prices: WriteReport = field(default_factory=WriteReport)
    checks: dict[str, int] = field(default_factory=dict)
    failed_checks: list[str] = field(default_factory=list)


def _read_popularity(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*gold.POPULARITY_COLUMNS)


def _read_prices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*gold.PRICE_COLUMNS)


def promote(
    spark: SparkSession,
    platform: Platform,
    paths: GoldPaths,
    day: str | None = None,
    strict: bool = True,
) -> PromotionReport:
    """Promote Silver to Gold for one day (``day``) or for all history.

    Reruns duplicate nothing: ids are stable and facts are upserted on their
    grain. With ``strict`` a failed enforced integrity check raises after the
    run is logged as failed; otherwise the report carries the failures.
    """
    log = RunLog(spark, paths.runs)
    run_id = log.start(PROMOTION_COMPONENT)
    report = PromotionReport(day=day)
    try:
        checkpoint_root(spark)
        players = platform.player_figures
        viewers = platform.viewer_figures
        snapshots = platform.price_snapshots
        if day is not None:
            d = as_date(day)
            players = players.filter(F.col("day") == d)
            viewers = viewers.filter(F.col("day") == d)
            snapshots = snapshots.filter(F.to_date("collected_at") == d)
        # The daily aggregates are small (titles x days): materialise them once
        # so the merge, its counts and the checks do not recompute Silver.
        players = players.checkpoint(eager=True)
        viewers = viewers.checkpoint(eager=True)
        snapshots = snapshots.checkpoint(eager=True)
        report.events = players.agg(F.coalesce(F.sum("samples"), F.lit(0))).first()[0]
        if report.events == 0:
            raise GateError(f"no player events for {day or 'any day'}: nothing promoted")

        current_dim = read_or_none(spark, paths.dim_games)
        if current_dim is None:
            current_dim = platform.tables.dim_games
        new_dim = quality.enforce(
            gold.merge_dim_games(current_dim, platform.mapping, platform.as_of), quality.dim_games_rules(), "dim_games"
        )
        report.dim_games = overwrite_table(spark, paths.dim_games, new_dim)
        dim = spark.read.parquet(paths.dim_games)

        current_stores = read_or_none(spark, paths.dim_stores) or gold.empty_stores(spark)
        overwrite_table(spark, paths.dim_stores, gold.merge_dim_stores(current_stores, gold.steam_store(spark)))
        stores = spark.read.parquet(paths.dim_stores)

        facts = gold.popularity_facts(players, dim, viewers)
        report.popularity = merge_table(
            spark,
            paths.popularity,
            facts,
            gold.POPULARITY_KEY,
            gold.merge_popularity,
            partition_by="day",
            empty=spark.createDataFrame([], facts.schema),
            # unique by construction: one daily row per app id, one app id per game id;
            # the duplicate_grain check below verifies the written table
            check_unique=False,
        )
        price_rows = gold.price_facts(snapshots, dim, stores).withColumn("day", F.to_date("collected_at"))
        report.prices = merge_table(
            spark,
            paths.prices,
            price_rows,
            gold.PRICE_KEY,
            lambda cur, inc: gold.merge_prices(cur, inc).withColumn("day", F.to_date("collected_at")),
            partition_by="day",
            empty=spark.createDataFrame([], price_rows.schema),
            # one snapshot per (app id, instant) and one store: unique on the fact grain
            check_unique=False,
        )

        checks = quality.gold_integrity(
            dim, _read_popularity(spark, paths.popularity), _read_prices(spark, paths.prices)
        ).collect()
        report.checks = {r["check"]: r["violations"] for r in checks}
        report.failed_checks = [c for c in quality.PROMOTION_CHECKS if report.checks.get(c, 0) > 0]
        if day is not None:
            promoted = _read_popularity(spark, paths.popularity).filter(F.col("day") == as_date(day)).limit(1).count()
            if promoted == 0:
                report.failed_checks.append(f"no popularity facts for {day}")
    except Exception as exc:
        log.finish(run_id, PROMOTION_COMPONENT, False, error=f"{type(exc).__name__}: {exc}")
        raise
    ok = not report.failed_checks
    log.finish(
        run_id,
        PROMOTION_COMPONENT,
        ok,
        records_in=report.events,
        records_written=report.popularity.inserted + report.popularity.updated + report.prices.inserted + report.prices.updated,
        error=None if ok else "integrity checks failed: " + ", ".join(report.failed_checks),
    )
    if strict and not ok:
        raise IntegrityError("integrity checks failed: " + ", ".join(report.failed_checks))
    return report


def refresh_facts(spark: SparkSession, silver: IngestPaths, paths: GoldPaths, days: list) -> tuple[DataFrame, WriteReport]:
    """Bring the popularity facts of ``days`` in line with the stored events; return those that changed and what was written.

    Only days with a changed fact are written.
    """
    stored = stored_table(spark, silver, days)
    dim = spark.read.parquet(paths.dim_games)
    facts = gold.popularity_facts(stats.daily_player_figures(stored), dim, stats.daily_viewer_figures(stored))
    current = read_or_none(spark, paths.popularity)
    current = facts.limit(0) if current is None else current.select(*gold.POPULARITY_COLUMNS).filter(F.col("day").isin(days))
    changed = gold.changed_popularity(current, facts).checkpoint(eager=True)
    if changed.isEmpty():
        return changed, WriteReport()
    return changed, merge_table(
        spark, paths.popularity, changed.drop("change"), gold.POPULARITY_KEY, gold.merge_popularity, partition_by="day", check_unique=False
    )


def promote_messages(
    spark: SparkSession, messages: DataFrame, mapping: DataFrame, silver: IngestPaths, paths: GoldPaths, more_days: list | None = None
) -> tuple[DataFrame, WriteReport, dict[str, int], list]:
    """Store ``messages`` and write only the popularity facts that they change.

    Only the days that the messages report on, and ``more_days``, are read. Returns
    those facts, what was written, the counts of the ingestion and those days.
    """
    checkpoint_root(spark)
    counts = ingest_batch(spark, messages, mapping, silver, with_summaries=True)
    valid = events.valid_rows(events.validate(events.parse_messages(messages), mapping))
    days = sorted({*touched_values(valid.select(F.to_date("collected_at").alias("day")), "day"), *(more_days or [])})
    return *refresh_facts(spark, silver, paths, days), counts, days


def promote_late(spark: SparkSession, messages: DataFrame, mapping: DataFrame, silver: IngestPaths, paths: GoldPaths) -> DataFrame:
    """Bring late ``messages`` into a promoted warehouse and return the facts that they change.

    A run repeated after a failure finishes what is missing.
    """
    with RunLog(spark, paths.runs).run(PROMOTION_COMPONENT) as run:
        changed, report, counts, _ = promote_messages(spark, messages, mapping, silver, paths)
        run.records_in, run.records_written = counts["read"], report.inserted + report.updated
    return changed


# ------------------------------------------------------------ queries (spark, folder)


def promote_late_arrivals(spark: SparkSession, folder: str, cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Promote what had arrived by ``cutoff``, then bring in the messages that came later."""
    root = fresh_folder(spark, "late")
    silver, paths = IngestPaths(os.path.join(root, "silver")), GoldPaths(os.path.join(root, "gold"))
    p = Platform(spark, folder, silver=silver.root)
    messages, limit = p.tables.topic_messages, as_timestamp(cutoff)
    ingest_batch(spark, messages.filter(F.col("timestamp") < limit), p.mapping, silver)
    promote(spark, p, paths, strict=False)
    changed = promote_late(spark, messages.filter(F.col("timestamp") >= limit), p.mapping, silver, paths)
    return changed.select("game_id", "steam_appid", "day", "change", *gold.MEASURES)


def promote_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the promotion over all history into a new Gold folder; return the popularity fact.

    The run is logged; failed integrity checks are reported in the run log
    (price 0 is promoted and reported, as Silver allows it).
    """
    paths = GoldPaths(fresh_folder(spark, "gold"))
    promote(spark, Platform(spark, folder), paths, strict=False)
    return _read_popularity(spark, paths.popularity)


def promote_gold_day(spark: SparkSession, folder: str, day: str = "2026-03-30") -> DataFrame:
    """Promote one day onto Gold; return that day's popularity rows after the run."""
    paths = GoldPaths(fresh_folder(spark, "gold"))
    promote(spark, Platform(spark, folder), paths, day=day, strict=False)
    return _read_popularity(spark, paths.popularity).filter(F.col("day") == as_date(day))


def promote_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Build and upsert the price fact into a new Gold folder; return it."""
    p = Platform(spark, folder)
    paths = GoldPaths(fresh_folder(spark, "gold"))
    overwrite_table(spark, paths.dim_games, p.dim)
    overwrite_table(spark, paths.dim_stores, p.stores)
    dim = spark.read.parquet(paths.dim_games)
    stores = spark.read.parquet(paths.dim_stores)
    rows = gold.price_facts(p.price_snapshots, dim, stores).withColumn("day", F.to_date("collected_at"))
    merge_table(
        spark,
        paths.prices,
        rows,
        gold.PRICE_KEY,
        lambda cur, inc: gold.merge_prices(cur, inc).withColumn("day", F.to_date("collected_at")),
        partition_by="day",
        empty=spark.createDataFrame([], rows.schema),
    )
    return _read_prices(spark, paths.prices)


def merge_dim_games(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Merge the id map into a copy of the game dimension, rewrite that copy in place and return it."""
    p = Platform(spark, folder, as_of)
    path = GoldPaths(fresh_folder(spark, "dimension")).dim_games
    overwrite_table(spark, path, p.tables.dim_games)
    merged = gold.merge_dim_games(spark.read.parquet(path), p.mapping, p.as_of)
    overwrite_table(spark, path, quality.enforce(merged, quality.dim_games_rules(), "dim_games"))
    return spark.read.parquet(path)


def popularity_facts(spark: SparkSession, folder: str) -> DataFrame:
    return Platform(spark, folder).popularity


def genre_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    p = Platform(spark, folder)
    return analytics.genre_leaderboard(p.stored_popularity(), p.dim)


def rolling_player_average(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_player_average(Platform(spark, folder).popularity)


def daily_genre_ranking(spark: SparkSession, folder: str) -> DataFrame:
    p = Platform(spark, folder)
    return analytics.daily_genre_ranking(p.popularity, p.dim)


def popularity_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    p = Platform(spark, folder)
    return analytics.popularity_dashboard(p.popularity, p.dim)


def top_popularity(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    p = Platform(spark, folder)
    return analytics.top_popularity(analytics.popularity_dashboard(p.popularity, p.dim), k)


def promoted_prices(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    p = Platform(spark, folder)
    return analytics.promoted_prices(p.prices, p.dim, k)


def gold_integrity(spark: SparkSession, folder: str) -> DataFrame:
    p = Platform(spark, folder)
    return quality.gold_integrity(p.dim, p.stored_popularity(), p.prices)


def promotion_gates(spark: SparkSession, folder: str) -> DataFrame:
    p = Platform(spark, folder)
    players = p.stored.filter(F.col("target") == "player_count_events")
    return quality.promotion_gates(spark, players, p.popularity, FIRST_DAY, LAST_DAY)


def table_volumes(spark: SparkSession, folder: str) -> DataFrame:
    p = Platform(spark, folder)
    return quality.table_volumes(
        {
            "dim_games": p.dim,
            "dim_stores": p.stores,
            "fact_prices": p.prices,
            "fact_popularity_history": p.popularity,
        }
    )


def gold_lag(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    p = Platform(spark, folder, as_of)
    return quality.gold_lag(p.popularity, p.dim, p.as_of)


def viewers_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Which titles are watched more than they are played, by day."""
    p = Platform(spark, folder)
    return analytics.viewers_per_player(p.popularity, p.dim)


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How each game's players differ between discounted and plain days."""
    p = Platform(spark, folder)
    return analytics.promotion_effect(p.popularity, p.prices, p.dim)
