"""Serving analytics over Gold: rolling averages, genre ranks and top-k lists.

Window sizes are bounded by the data's shape: the rolling window spans one
game's days, the rank windows one ``(genre, day)``. The leaderboard keeps the
global latest day through a one-row aggregate joined back (broadcast by
size), so no value is collected to the driver. Averages are carried in
integer cents, so the half-up roundings are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.functions.numeric import half_up_scaled

ROLLING_ROWS = 7


def _cents(col: Column) -> Column:
    return (col * F.lit(100)).cast("long")


def rolling_average(facts: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Mean of ``avg_player_count`` over the current and ``rows - 1`` preceding rows per game.

    Rows, not calendar days: gaps in a game's history widen the span.
    Adds ``rolling_avg`` (half up, 2 dp) and ``window_rows``.
    """
    w = Window.partitionBy("game_id").orderBy("day").rowsBetween(-(rows - 1), 0)
    cents = _cents(F.col("avg_player_count"))
    framed = facts.select(
        "*",
        F.sum(cents).over(w).alias("_sum"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
        F.count(F.col("avg_player_count")).over(w).alias("_n"),
    )
    return framed.select(
        *[c for c in framed.columns if c not in ("_sum", "_n")],
        half_up_scaled("_sum", "_n * 100", 2, 1, 12).alias("rolling_avg"),
    )


def last_facts(facts: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """The latest ``rows`` facts of each game: all that the rolling average of its last day needs."""
    newest = Window.partitionBy("game_id").orderBy(F.col("day").desc())
    return facts.withColumn("_age", F.row_number().over(newest)).filter(F.col("_age") <= rows).drop("_age")


def rank_and_share(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rank with gaps by ``avg_player_count`` (descending, NULLs last) and share of the group total.

    ``share_pct`` is ``100 * avg / sum(avg)`` over the group, half up to one
    decimal, NULL when the total is 0 or NULL.
    """
    order = Window.partitionBy(*by).orderBy(F.col("avg_player_count").desc_nulls_last())
    total = Window.partitionBy(*by)
    cents = _cents(F.col("avg_player_count"))
    ranked = rows.select(
        "*",
        F.rank().over(order).cast("int").alias("rank"),
        cents.alias("_cents"),
        F.sum(cents).over(total).alias("_total"),
    )
    return ranked.select(
        *[c for c in ranked.columns if c not in ("_cents", "_total")],
        half_up_scaled("_cents", "_total", 1, 100, 5).alias("share_pct"),
    )


def with_game(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts joined to the dimension for name, genre and tier."""
    d = dim.select(F.col("game_id").alias("_gid"), "unified_name", "genre", "critical_tier")
    return facts.join(d, facts["game_id"] == d["_gid"]).drop("_gid")


def rolling_player_average(facts: DataFrame) -> DataFrame:
    return rolling_average(facts).select(
        "game_id", "steam_appid", "day", "avg_player_count", "rolling_avg", "window_rows"
    )


def daily_genre_ranking(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Rank and share of every game within its genre, for every day."""
    return rank_and_share(with_game(facts, dim), ["genre", "day"]).select(
        "genre", "day", "game_id", "steam_appid", "avg_player_count", "rank", "share_pct"
    )


def genre_leaderboard(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Flagship: on the latest day, rank within genre with the 7-row rolling average and share."""
    enriched = rolling_average(with_game(facts, dim))
    latest = enriched.agg(F.max("day").alias("_latest"))
    on_latest = enriched.join(latest, enriched["day"] == latest["_latest"]).drop("_latest")
    ranked = rank_and_share(on_latest, ["genre"])
    return ranked.select(
        "genre",
        "game_id",
        "steam_appid",
        "unified_name",
        "day",
        "avg_player_count",
        "rolling_avg",
        "rank",
        "share_pct",
    ).orderBy(F.col("genre").asc_nulls_first(), "rank", "unified_name", "game_id")


def popularity_dashboard(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Serving view: the fact with game name, genre and tier."""
    return with_game(facts, dim).select(
        "game_id",
        "steam_appid",
        "unified_name",
        "genre",
        "critical_tier",
        "day",
        "avg_player_count",
        "avg_viewer_count",
    )


def with_position(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    The top-k is a global ordered limit (``TakeOrderedAndProject``): each task
    keeps its own best ``k`` and only those reach the final merge, so the
    numbering window never sees more than ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def top_popularity(dashboard: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` game-days with the highest average players."""
    order = [
        F.col("avg_player_count").desc(),
        F.col("day").desc(),
        F.col("unified_name").asc(),
        F.col("steam_appid").asc(),
    ]
    rows = dashboard.filter(F.col("avg_player_count").isNotNull())
    return with_position(rows, order, k).select("position", "unified_name", "steam_appid", "day", "avg_player_count")


def promoted_prices(prices: DataFrame, dim: DataFrame, k: int = 3) -> DataFrame:
    """A short list of the latest discounted prices with name and currency."""
    d = dim.select(F.col("game_id").alias("_gid"), "unified_name")
    rows = prices.filter(F.col("promotion_flag")).join(d, prices["game_id"] == d["_gid"])
    order = [
        F.col("collected_at").desc(),
        F.col("unified_name").asc(),
        F.col("price").asc(),
        F.col("steam_appid").asc(),
    ]
    return with_position(rows, order, k).select("position", "unified_name", "steam_appid", "price", "currency", "collected_at")


def viewers_per_player(popularity: DataFrame, dim: DataFrame) -> DataFrame:
    """Viewers per player (2 dp, half up) for every game-day with an audience figure; NULL without players."""
    rows = popularity.filter(F.col("avg_viewer_count").isNotNull())
    ratio = half_up_scaled("avg_viewer_count * 100", "avg_player_count * 100", 2)  # both have two decimals
    names = dim.select("game_id", "unified_name", "genre")
    return rows.withColumn("viewers_per_player", ratio).join(names, "game_id").select(
        "game_id", "steam_appid", "unified_name", "genre", "day", "avg_player_count", "avg_viewer_count", "viewers_per_player"
    )


def promotion_effect(popularity: DataFrame, prices: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean players of each game on days with a discount and on days at full price.

    Only days with both a price and a player figure count, and only games with days of both kinds.
    """
    days = prices.groupBy("game_id", F.to_date("collected_at").alias("day")).agg(F.coalesce(F.bool_or("promotion_flag"), F.lit(False)).alias("discounted"))
    players = F.col("avg_player_count").cast("double")
    rows = popularity.join(days, ["game_id", "day"]).groupBy("game_id").agg(
        F.count_if("discounted").alias("discounted_days"),
        F.count_if(~F.col("discounted")).alias("plain_days"),
        F.avg(F.when(F.col("discounted"), players)).alias("players_discounted"),
        F.avg(F.when(~F.col("discounted"), players)).alias("players_plain"),
    )
    change = 100 * (F.col("players_discounted") - F.col("players_plain")) / F.nullif("players_plain", F.lit(0.0))
    both = rows.filter((F.col("discounted_days") > 0) & (F.col("plain_days") > 0)).withColumn("change_pct", change)
    return both.join(dim.select("game_id", "steam_appid", "unified_name"), "game_id").select(
        "game_id", "steam_appid", "unified_name", "discounted_days", "plain_days", "players_discounted", "players_plain", "change_pct"
    )
