"""Gold: golden leaderboard, merge semantics and the promotion laws."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from questline.functions.time import as_timestamp
from questline.operators import analytics, gold

FACT_DDL = "game_id string, steam_appid bigint, day date, avg_player_count decimal(12,2), max_player_count int, avg_viewer_count decimal(12,2), max_viewer_count int"
DIM_DDL = gold.DIM_GAMES_DDL


def _golden(spark):
    days = [dt.date(2026, 1, d) for d in range(1, 9)]
    facts = []
    for i, d in enumerate(days):
        facts.append(("alpha", 900001, d, Decimal(100 * (i + 1)), None, None, None))
        facts.append(("beta", 900002, d, Decimal(50), None, None, None))
        facts.append(("gamma", 900003, d, Decimal(10), None, None, None))
    now = dt.datetime(2026, 1, 9, tzinfo=dt.timezone.utc)
    dims = [
        ("alpha", "Alpha", "Roguelike", None, None, None, None, 900001, None, None, None, now),
        ("beta", "Beta", "Roguelike", None, None, None, None, 900002, None, None, None, now),
        ("gamma", "Gamma", "Metroidvania", None, None, None, None, 900003, None, None, None, now),
    ]
    return spark.createDataFrame(facts, FACT_DDL), spark.createDataFrame(dims, DIM_DDL)


def test_golden_leaderboard(spark):
    facts, dim = _golden(spark)
    rows = analytics.genre_leaderboard(facts, dim).collect()
    got = {r["unified_name"]: (r["rolling_avg"], r["rank"], r["share_pct"], r["day"]) for r in rows}
    assert got == {
        "Alpha": (Decimal("500.00"), 1, Decimal("94.1"), dt.date(2026, 1, 8)),
        "Beta": (Decimal("50.00"), 2, Decimal("5.9"), dt.date(2026, 1, 8)),
        "Gamma": (Decimal("10.00"), 1, Decimal("100.0"), dt.date(2026, 1, 8)),
    }
    ranking = analytics.daily_genre_ranking(facts, dim).filter(F.col("day") == dt.date(2026, 1, 8)).collect()
    assert {(r["game_id"], r["rank"], r["share_pct"]) for r in ranking} == {
        ("alpha", 1, Decimal("94.1")), ("beta", 2, Decimal("5.9")), ("gamma", 1, Decimal("100.0"))}


def test_rolling_rows_not_days(spark):
    rows = [("g", 1, dt.date(2026, 1, d), Decimal(v), None, None, None) for d, v in [(1, 10), (5, 20), (20, 31)]]
    out = analytics.rolling_player_average(spark.createDataFrame(rows, FACT_DDL)).orderBy("day").collect()
    assert [(r["rolling_avg"], r["window_rows"]) for r in out] == [
        (Decimal("10.00"), 1), (Decimal("15.00"), 2), (Decimal("20.33"), 3)]


def test_rank_nulls_last_and_zero_share(spark):
    rows = [
        ("a", 1, dt.date(2026, 1, 1), Decimal(0), None, None, None),
        ("b", 2, dt.date(2026, 1, 1), None, None, None, None),
        ("c", 3, dt.date(2026, 1, 1), Decimal(0), None, None, None),
    ]
    dim = spark.createDataFrame(
        [(g, g, None, None, None, None, None, i, None, None, None, dt.datetime(2026, 1, 1)) for i, g in enumerate("abc", 1)], DIM_DDL)
    out = {r["game_id"]: (r["rank"], r["share_pct"]) for r in analytics.daily_genre_ranking(spark.createDataFrame(rows, FACT_DDL), dim).collect()}
    assert out == {"a": (1, None), "c": (1, None), "b": (3, None)}


def test_upsert_overwrites_with_null(spark):
    cur = spark.createDataFrame([("g", 1, dt.date(2026, 1, 1), Decimal(5), 9, Decimal(3), 4)], FACT_DDL)
    inc = spark.createDataFrame(
        [("g", 1, dt.date(2026, 1, 1), Decimal(6), 10, None, None), ("h", 2, dt.date(2026, 1, 1), Decimal(1), 1, None, None)], FACT_DDL)
    out = {r["game_id"]: r for r in gold.merge_popularity(cur, inc).collect()}
    assert out["g"]["avg_player_count"] == Decimal(6) and out["g"]["avg_viewer_count"] is None
    assert out["g"]["_change"] == "updated" and out["h"]["_change"] == "inserted"


def test_merge_dim_games_keeps_ids(spark):
    now = as_timestamp("2026-03-31T00:00:00+00:00")
    dim = spark.createDataFrame(
        [("keep-me", "Old", "RPG", "Dev", None, 120, None, 10, None, "slug", 7, dt.datetime(2026, 1, 1)),
         ("dup", "Old", "RPG", "Dev", None, None, None, 10, None, None, None, dt.datetime(2026, 1, 1)),
         ("nullid", "X", None, None, None, None, None, None, None, None, None, dt.datetime(2026, 1, 1))], DIM_DDL)
    mapping = spark.createDataFrame(
        [(10, "New", None, "Act", None, "55", 8, True, dt.datetime(2026, 1, 1)),
         (11, "Fresh", "Dev2", "Sim", None, None, 9, True, dt.datetime(2026, 1, 1)),
         (12, "Off", "Dev3", "Sim", None, None, None, False, dt.datetime(2026, 1, 1))],
        "steam_appid bigint, unified_name string, developer string, genre string, steam_name string, "
        "twitch_game_id string, rawg_id bigint, is_active boolean, updated_at timestamp")
    once = gold.merge_dim_games(dim, mapping, now)
    twice = gold.merge_dim_games(once, mapping, now)
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = {r["game_id"]: r for r in once.collect()}
    assert rows["keep-me"]["unified_name"] == "New" and rows["keep-me"]["metacritic_score"] == 120
    assert rows["keep-me"]["gog_slug"] == "slug" and rows["keep-me"]["rawg_id"] == 7 and rows["keep-me"]["developer"] is None
    assert rows["dup"]["unified_name"] == "New"
    new = [r for r in rows.values() if r["steam_appid"] == 11]
    assert len(new) == 1 and len(new[0]["game_id"]) == 36 and new[0]["rawg_id"] == 9
    assert not [r for r in rows.values() if r["steam_appid"] == 12]


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.select(*sorted(df.columns)).collect())


def test_promotion_laws(spark, data_dir, scratch):
    from questline.plans.gold import GateError, GoldPaths, promote
    from questline.plans.platform import Platform

    folder = os.path.join(data_dir, "sf0.001")
    p = Platform(spark, folder)
    full = GoldPaths(os.path.join(scratch, "full"))
    promote(spark, p, full, strict=False)
    first = _rows(spark.read.parquet(full.popularity))
    first_prices = _rows(spark.read.parquet(full.prices))
    promote(spark, p, full, strict=False)
    assert _rows(spark.read.parquet(full.popularity)) == first
    assert _rows(spark.read.parquet(full.prices)) == first_prices

    daily = GoldPaths(os.path.join(scratch, "daily"))
    days = sorted({r["day"] for r in spark.read.parquet(full.popularity).select("day").collect()})
    for d in days:
        promote(spark, p, daily, day=d.isoformat(), strict=False)
    assert _rows(spark.read.parquet(daily.popularity)) == first
    again = promote(spark, p, daily, day=days[-1].isoformat(), strict=False)
    assert again.popularity.inserted == 0
    assert _rows(spark.read.parquet(daily.popularity)) == first
    try:
        promote(spark, p, daily, day="2025-01-01", strict=False)
        raise AssertionError("a day without events must fail the gate")
    except GateError:
        pass
    assert _rows(spark.read.parquet(daily.popularity)) == first
