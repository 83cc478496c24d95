"""Daily runs on stored tables against computing everything anew."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from questline.functions.time import as_timestamp
from questline.operators import analytics, events, quality
from questline.plans import daily, gold, monitoring
from questline.plans.platform import Platform
from questline.streaming.ingest import IngestPaths

T0 = dt.datetime(2026, 3, 5, 10, 0, tzinfo=dt.timezone.utc)
MESSAGES = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def player(offset, appid, minutes, count=5, delay=30):
    """A made-up player message about a sample taken ``minutes`` after T0."""
    at = T0 + dt.timedelta(minutes=minutes)
    value = f'{{"steam_appid": {appid}, "player_count": {count}, "collected_at": "{at.isoformat()}"}}'
    return (events.PLAYER_TOPIC, 0, offset, str(appid), value, at + dt.timedelta(seconds=delay))


def mapping(spark, *ids):
    ddl = "steam_appid bigint, unified_name string, genre string, developer string, twitch_game_id string, rawg_id bigint, is_active boolean"
    return spark.createDataFrame([(i, f"game {i}", "Indie", "dev", None, None, True) for i in ids], ddl)


def test_daily_runs_equal_a_full_promotion(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    p, stored, paths = daily._promoted(spark, folder)
    facts = spark.read.parquet(paths.popularity).select(*gold.gold.POPULARITY_COLUMNS)
    assert same(facts, p.popularity)
    assert daily.promote_arrivals(spark, p, stored, paths).isEmpty()
    tails = spark.read.parquet(paths.tails)
    assert same(tails, analytics.last_facts(p.popularity))
    assert same(analytics.genre_leaderboard(tails, p.dim), gold.genre_leaderboard(spark, folder))
    for as_of in ("2026-03-31T00:00:00+00:00", "2026-03-29T13:37:00+00:00"):
        found = daily.metric_rows(daily.stored_indicators(spark, stored, paths, p.mapping, p.tables.run_events, as_of))
        want = {r.regle: r.valeur for r in monitoring.supervision_metrics(spark, folder, as_of).collect()}
        assert {r.regle: r.valeur for r in found.collect()} == want


def test_late_facts_refresh_the_tail(spark, scratch):
    """A changed fact, one between stored ones, one older than a full tail and one before a short tail."""
    paths = gold.GoldPaths(scratch)
    day = lambda n: dt.date(2026, 3, n)
    columns = "game_id string, steam_appid bigint, day date, avg_player_count decimal(12,2), max_player_count int, avg_viewer_count decimal(12,2), max_viewer_count int, gold_loaded_at timestamp"
    kept = [c.split()[0] for c in columns.split(", ") if c.split()[0] in gold.gold.POPULARITY_COLUMNS]

    def store(counts):
        rows = [(g, 1, day(d), Decimal(n), n, None, None, T0) for (g, d), n in counts.items()]
        spark.createDataFrame(rows, columns).select(*kept).write.mode("overwrite").parquet(paths.popularity)

    counts = {("full", d): d for d in range(2, 20, 2)} | {("short", 10): 1, ("short", 12): 2}
    store(counts)
    daily.refresh_tails(spark, paths, [day(18)])
    late = {("full", 16): 99, ("full", 13): 5, ("full", 3): 7, ("short", 3): 8}
    store(counts | late)
    daily.refresh_tails(spark, paths, [day(d) for d in (3, 13, 16)])
    found = {(r.game_id, r.day.day): r.avg_player_count for r in spark.read.parquet(paths.tails).collect()}
    assert found == {("full", 8): 8, ("full", 10): 10, ("full", 12): 12, ("full", 13): 5, ("full", 14): 14, ("full", 16): 99, ("full", 18): 18,
                     ("short", 3): 8, ("short", 10): 1, ("short", 12): 2}


def test_failed_run_is_made_up_for(spark, scratch, monkeypatch):
    """Verdicts and tails of facts that a failed run had already written."""
    silver_paths, paths, ids = IngestPaths(os.path.join(scratch, "s")), gold.GoldPaths(os.path.join(scratch, "g")), mapping(spark, 1)
    p = Platform(spark, scratch)
    dim = "game_id string, unified_name string, genre string, developer string, release_date date, metacritic_score smallint, critical_tier string, steam_appid bigint, twitch_game_id string, gog_slug string, rawg_id bigint, gold_loaded_at timestamp"
    p.tables.replace("dim_games", spark.createDataFrame([], dim))
    p.__dict__.update(mapping=ids)
    p.tables.replace("topic_messages", spark.createDataFrame([player(0, 1, 0)], MESSAGES))
    with monkeypatch.context() as broken:
        broken.setattr(daily, "refresh_verdicts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.promote_arrivals(spark, p, silver_paths, paths)
    assert daily.promote_arrivals(spark, p, silver_paths, paths).isEmpty()
    assert spark.read.parquet(paths.verdicts).first()["facts"] == 1
    assert spark.read.parquet(paths.tails).count() == 1


def test_new_titles_get_their_earlier_facts(spark, scratch):
    """A title stored before it was active appears with its history once the dimension has it."""
    silver_paths, paths = IngestPaths(os.path.join(scratch, "s")), gold.GoldPaths(os.path.join(scratch, "g"))
    p = Platform(spark, scratch)
    dim = "game_id string, unified_name string, genre string, developer string, release_date date, metacritic_score smallint, critical_tier string, steam_appid bigint, twitch_game_id string, gog_slug string, rawg_id bigint, gold_loaded_at timestamp"
    p.tables.replace("dim_games", spark.createDataFrame([], dim))
    run = lambda ids, *rows: (
        p.__dict__.update(mapping=ids), p.tables.replace("topic_messages", spark.createDataFrame(list(rows), MESSAGES)),
        {(r.steam_appid, r.day.day, r.change) for r in daily.promote_arrivals(spark, p, silver_paths, paths).collect()},
    )[-1]
    first = [player(0, 1, 0), player(1, 2, 0)]
    inactive = mapping(spark, 1, 2).withColumn("is_active", F.col("steam_appid") == 1)
    assert run(inactive, *first) == {(1, 5, "inserted")}
    assert run(mapping(spark, 1, 2), *first, player(2, 1, 1440)) == {(2, 5, "inserted"), (1, 6, "inserted")}
    assert run(mapping(spark, 1, 2), *first, player(2, 1, 1440), player(3, 1, 60, count=9)) == {(1, 5, "updated")}


def test_bad_rows_of_older_days_stay_reported(spark, scratch):
    paths = gold.GoldPaths(scratch)
    day = lambda n: dt.date(2026, 3, n)
    spark.createDataFrame([("a",), ("b",)], "game_id string").write.parquet(paths.dim_games)
    rows = [("a", day(1), -2), ("b", day(1), 3), ("c", day(2), 1), ("a", day(2), 1), ("a", day(2), 1), ("b", day(3), 1)]
    spark.createDataFrame(rows, "game_id string, day date, avg_player_count int").write.partitionBy("day").parquet(paths.popularity)
    daily.refresh_verdicts(spark, paths, [day(1), day(2)])
    daily.refresh_verdicts(spark, paths, [day(3)])
    assert daily.failed_verdicts(spark, paths) == "integrity checks failed: negative_average (1), duplicate_grain (1), orphan_popularity (1)"
    lag = quality.stored_gold_lag(spark.read.parquet(paths.verdicts), spark.read.parquet(paths.dim_games), as_timestamp("2026-03-05T06:00:00"))
    assert tuple(lag.first()) == (day(3), 1, 2, 2)
