"""Promoted figures in context: the market sheet, and the way back from a figure to its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.functions.numeric import half_up_scaled
from questline.operators import analytics, bronze, events

PRICE = ["price", "currency", "discount_percent", "price_day"]


def prices_in_force(days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``steam_appid, day`` of ``days`` with the price last seen by the end of each day.

    Snapshots are reduced to the last one of each day first, so that a title's
    prices and days together are no more than two rows per calendar day.
    """
    seen = F.struct(
        F.col("price_final").alias("price"), "currency", "discount_percent", F.to_date("collected_at").alias("price_day")
    )
    daily = snapshots.groupBy("steam_appid", F.to_date("collected_at").alias("day")).agg(F.max_by(seen, "collected_at").alias("_seen"))
    asked = days.select("steam_appid", "day").distinct()
    until = Window.partitionBy("steam_appid").orderBy("day")
    known = asked.withColumn("_asked", F.lit(True)).join(daily, ["steam_appid", "day"], "full_outer").withColumn("_seen", F.last("_seen", ignorenulls=True).over(until))
    return known.filter("_asked").select("steam_appid", "day", *[F.col(f"_seen.{c}").alias(c) for c in PRICE])


def market_sheet(facts: DataFrame, dim: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every promoted game and day with its catalogue data, rank, weekly change, audience and price."""
    games = dim.select("game_id", "unified_name", "developer", "genre")
    ranks = analytics.daily_genre_ranking(facts, dim).select("game_id", "day", F.col("rank").alias("genre_rank"))
    cents = (F.col("avg_player_count") * 100).cast("bigint")
    earlier = facts.select("game_id", F.date_add("day", 7).alias("day"), cents.alias("_earlier"))
    joined = facts.withColumn("_now", cents).join(earlier, ["game_id", "day"], "left").join(games, "game_id").join(ranks, ["game_id", "day"])
    return joined.join(prices_in_force(facts, snapshots), ["steam_appid", "day"], "left").select(
        "game_id", "steam_appid", "unified_name", "developer", "genre", "day", "avg_player_count",
        half_up_scaled("_now - _earlier", "_earlier", 1, 100, 20).alias("week_change_pct"), "genre_rank", "avg_viewer_count", *PRICE,
    )


def trace_figures(valid: DataFrame, facts: DataFrame, players: DataFrame, audiences: DataFrame, archive_keys: DataFrame) -> DataFrame:
    """Each stored event behind a promoted figure, with its message and its archived response.

    ``valid`` holds all valid messages; ``archive_keys`` the archive without payloads;
    ``players`` and ``audiences`` the decoded responses.
    """
    copies = valid.groupBy(*events.EVENT_KEY).agg((F.count(F.lit(1)) - 1).alias("absorbed"))
    promoted = facts.select("steam_appid", "day").distinct()
    stored = events.first_write_wins(valid).withColumn("day", F.to_date("collected_at")).join(promoted, ["steam_appid", "day"], "left_semi")
    is_player = F.col("target") == events.PLAYER_TARGET
    asked = stored.join(copies, events.EVENT_KEY).withColumns({
        "source": F.when(is_player, F.lit(bronze.PLAYERS)).otherwise(F.lit(bronze.AUDIENCE)),
        "identifiant": F.when(is_player, F.col("steam_appid").cast("string")).otherwise(F.col("twitch_game_id")),
        "collecte_le": F.col("collected_at"),
    })
    counts = players.select("reponse_id", F.col("player_count").cast("bigint").alias("archived_count")).unionByName(
        audiences.select("reponse_id", F.col("viewer_count").alias("archived_count"))
    )
    responses = archive_keys.select(*bronze.ARCHIVE_KEY, "reponse_id").join(counts, "reponse_id", "left")
    return asked.join(responses, bronze.ARCHIVE_KEY, "left").select(
        "target", "steam_appid", "day", "collected_at", "count", "kafka_partition", "kafka_offset", "absorbed", "reponse_id", "archived_count"
    )
