"""Contracts: a clean Gold passes all 29; four bad rows fail exactly five."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from questline.operators import analytics, contracts, gold, quality

FACT_DDL = ("game_id string, steam_appid bigint, day date, avg_player_count decimal(12,2), max_player_count int, "
            "avg_viewer_count decimal(12,2), max_viewer_count int")
PRICE_DDL = ("price_id string, game_id string, store_id string, steam_appid bigint, price decimal(10,2), currency string, "
             "promotion_flag boolean, collected_at timestamp")


def _gold(spark, bad=False):
    days = [dt.date(2026, 1, d) for d in range(1, 9)]
    games = [("alpha", "Alpha", "Roguelike", 900001), ("beta", "Beta", "Roguelike", 900002), ("gamma", "Gamma", "Metroidvania", 900003)]
    now = dt.datetime(2026, 1, 9, tzinfo=dt.timezone.utc)
    dims = [(g, n, genre, None, None, 80, None, a, None, None, None, now) for g, n, genre, a in games]
    facts = []
    for i, d in enumerate(days):
        facts += [("alpha", 900001, d, Decimal(100 * (i + 1)), 1, None, None), ("beta", 900002, d, Decimal(50), 1, None, None),
                  ("gamma", 900003, d, Decimal(10), 1, None, None)]
    at = dt.datetime(2026, 1, 8, 10, 0, tzinfo=dt.timezone.utc)
    stores = [("s1", "api-store", None, "api")]
    prices = [(f"p{g}", g, "s1", a, Decimal("19.99"), "EUR", g == "alpha", at) for g, _, _, a in games]
    if bad:
        prices.append(("p-neg", "alpha", "s1", 900001, Decimal("-5.00"), "EUR", False, at + dt.timedelta(hours=1)))
        prices.append(("p-orphan", "nobody", "s1", 1, Decimal("1.00"), "EUR", False, at))
        facts.append(("alpha", 900001, days[-1], Decimal(999), 1, None, None))
        dims.append(("alpha-2", "Alpha Copy", "Roguelike", None, None, None, None, 900001, None, None, None, now))
    dim = spark.createDataFrame(dims, gold.DIM_GAMES_DDL)
    fact = spark.createDataFrame(facts, FACT_DDL)
    return {
        "dim_games": dim,
        "dim_stores": spark.createDataFrame(stores, gold.DIM_STORES_DDL),
        "fact_prices": spark.createDataFrame(prices, PRICE_DDL),
        "fact_popularity_history": fact,
        "v_popularity_dashboard": analytics.popularity_dashboard(fact, dim),
    }


def test_clean_gold_passes_everything(spark):
    rows = contracts.run_contracts(spark, _gold(spark)).collect()
    assert len(rows) == 29
    assert [r["contract"] for r in rows if r["status"] == "FAIL"] == []
    integrity = {r["check"]: r["violations"] for r in quality.gold_integrity(
        _gold(spark)["dim_games"], _gold(spark)["fact_popularity_history"], _gold(spark)["fact_prices"]).collect()}
    assert set(integrity.values()) == {0}


def test_four_bad_rows_fail_exactly_five(spark):
    rows = contracts.run_contracts(spark, _gold(spark, bad=True)).collect()
    failed = sorted(r["contract"] for r in rows if r["status"] == "FAIL")
    assert failed == sorted([
        "fact_prices.price.expression",
        "fact_prices.game_id.relationship",
        "fact_popularity_history.game_id_day.unique_combination",
        "v_popularity_dashboard.game_id_day.unique_combination",
        "dim_games.steam_appid.unique",
    ])


def test_silver_price_rules_set_rows_aside(spark):
    rows = spark.createDataFrame(
        [(1, Decimal("1.00"), Decimal("2.00"), 10, "EUR"), (2, Decimal("-1.00"), None, 0, "EUR"), (3, Decimal("1.00"), None, 120, "EUR")],
        "steam_appid bigint, price_final decimal(10,2), price_initial decimal(10,2), discount_percent smallint, currency string")
    clean, refused = quality.split_valid(rows, quality.silver_rules("price_snapshots"))
    assert [r["steam_appid"] for r in clean.collect()] == [1]
    assert {r["steam_appid"]: r["_failed"] for r in refused.collect()} == {2: ["price_final_not_negative"], 3: ["discount_in_range"]}


def test_usage_by_warehouse(spark):
    rows = [("WH_A", dt.datetime(2026, 8, 20, 1), 0.12345), ("WH_A", dt.datetime(2026, 8, 31, 1), 1.0),
            ("WH_B", dt.datetime(2026, 8, 25, 1), 0.5)]
    m = spark.createDataFrame(rows, "warehouse_name string, start_time timestamp, credits_used double")
    out = quality.usage_by_warehouse(m).collect()
    assert [(r["warehouse_name"], r["credits"], r["first_day"], r["last_day"]) for r in out] == [
        ("WH_A", 1.1235, dt.date(2026, 8, 20), dt.date(2026, 8, 31)),
        ("WH_B", 0.5, dt.date(2026, 8, 25), dt.date(2026, 8, 25))]


def test_stage_silver_writes_empty_sets(spark, data_dir, scratch):
    import os

    from questline.plans.staging import stage_silver

    counts = stage_silver(spark, os.path.join(data_dir, "sf0.001"), scratch)
    assert set(counts) == {"GAME_MAPPING", "DAILY_STATS", "DAILY_VIEWERS", "PRICE_SNAPSHOTS"}
    staged = spark.read.parquet(os.path.join(scratch, "DAILY_STATS"))
    assert "STEAM_APPID" in staged.columns and staged.count() == counts["DAILY_STATS"]
