"""Gold: the star schema and its keyed merges.

Dimensions are type 1 (overwritten in place). Facts are upserted on their
grain. Each merge here is a pure plan from ``(current, incoming)`` to the new
table; ``questline.sources.lake`` writes it back, touching only the
partitions that change. Surrogate ids are hashes of natural keys, so a rerun
or a retried task produces the same ids and ids already stored are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.functions.ids import uuid_from_key

DIM_GAMES_COLUMNS = [
    "game_id",
    "unified_name",
    "genre",
    "developer",
    "release_date",
    "metacritic_score",
    "critical_tier",
    "steam_appid",
    "twitch_game_id",
    "gog_slug",
    "rawg_id",
    "gold_loaded_at",
]
DIM_GAMES_DDL = (
    "game_id string, unified_name string, genre string, developer string, release_date date, "
    "metacritic_score smallint, critical_tier string, steam_appid bigint, twitch_game_id string, "
    "gog_slug string, rawg_id bigint, gold_loaded_at timestamp"
)
DIM_STORES_DDL = "store_id string, name string, base_url string, source_type string"
POPULARITY_COLUMNS = [
    "game_id",
    "steam_appid",
    "day",
    "avg_player_count",
    "max_player_count",
    "avg_viewer_count",
    "max_viewer_count",
]
POPULARITY_KEY = ["game_id", "day"]
MEASURES = ["avg_player_count", "max_player_count", "avg_viewer_count", "max_viewer_count"]
PRICE_COLUMNS = [
    "price_id",
    "game_id",
    "store_id",
    "steam_appid",
    "price",
    "currency",
    "promotion_flag",
    "collected_at",
]
PRICE_KEY = ["game_id", "store_id", "collected_at"]

# The one store whose prices are sampled: name, home page, how it is read.
STEAM_STORE = ("Steam", "https://store.steampowered.com", "api")

_UPDATED_FROM_MAPPING = ["unified_name", "genre", "developer", "twitch_game_id"]


def game_id_for(appid: Column) -> Column:
    return uuid_from_key("game", appid)


def store_id_for(name: Column) -> Column:
    return uuid_from_key("store", name)


def merge_dim_games(dim: DataFrame, mapping: DataFrame, as_of: Column) -> DataFrame:
    """Upsert active mapped titles into the game dimension; never delete.

    A dimension row with a matching app id takes name, genre, developer and
    Twitch id from the map and ``gold_loaded_at = as_of``; its other columns
    are kept. An unknown app id adds a row whose ``game_id`` is derived from
    the app id alone. NULL app ids never match.
    """
    src = mapping.filter(F.col("is_active")).select(
        F.col("steam_appid").alias("_sid"),
        *[F.col(c).alias(f"_s_{c}") for c in _UPDATED_FROM_MAPPING],
        F.col("rawg_id").alias("_s_rawg_id"),
    )
    d = dim.select(*DIM_GAMES_COLUMNS)
    joined = d.join(src, d["steam_appid"] == src["_sid"], "left")
    matched = F.col("_sid").isNotNull()
    updated = joined.select(
        *[
            F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
            if c in _UPDATED_FROM_MAPPING
            else F.when(matched, as_of).otherwise(F.col(c)).alias(c)
            if c == "gold_loaded_at"
            else F.col(c)
            for c in DIM_GAMES_COLUMNS
        ]
    )
    new_ids = src.join(d.select("steam_appid"), src["_sid"] == d["steam_appid"], "left_anti")
    added = new_ids.select(
        game_id_for(F.col("_sid")).alias("game_id"),
        F.col("_s_unified_name").alias("unified_name"),
        F.col("_s_genre").alias("genre"),
        F.col("_s_developer").alias("developer"),
        F.lit(None).cast("date").alias("release_date"),
        F.lit(None).cast("smallint").alias("metacritic_score"),
        F.lit(None).cast("string").alias("critical_tier"),
        F.col("_sid").alias("steam_appid"),
        F.col("_s_twitch_game_id").alias("twitch_game_id"),
        F.lit(None).cast("string").alias("gog_slug"),
        F.col("_s_rawg_id").alias("rawg_id"),
        as_of.alias("gold_loaded_at"),
    )
    return updated.unionByName(added)


def merge_dim_stores(stores: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert-only merge on ``name``: existing stores are kept as they are."""
    new = incoming.join(stores.select("name"), "name", "left_anti")
    return stores.select("store_id", "name", "base_url", "source_type").unionByName(
        new.select(store_id_for(F.col("name")).alias("store_id"), "name", "base_url", "source_type")
    )


def steam_store(spark) -> DataFrame:
    """The incoming store rows: the Steam store only."""
    name, url, kind = STEAM_STORE
    return spark.createDataFrame([(name, url, kind)], "name string, base_url string, source_type string")


def empty_stores(spark) -> DataFrame:
    return spark.createDataFrame([], DIM_STORES_DDL)


def popularity_facts(players: DataFrame, dim: DataFrame, viewers: DataFrame | None = None) -> DataFrame:
    """Daily players joined to the dimension and left-joined to daily viewers.

    A title under two game ids gives two fact rows. Days with viewers but no
    players are absent. Without a viewer table the viewer columns are typed NULLs.
    """
    p = players.select("steam_appid", "day", "avg_player_count", F.col("max_player_count").cast("int").alias("max_player_count"))
    d = dim.select("game_id", F.col("steam_appid").alias("_dim_appid"))
    facts = p.join(d, p["steam_appid"] == d["_dim_appid"]).drop("_dim_appid")
    if viewers is None:
        facts = facts.withColumn("avg_viewer_count", F.lit(None).cast("decimal(12,2)")).withColumn(
            "max_viewer_count", F.lit(None).cast("int")
        )
    else:
        v = viewers.select(
            "steam_appid",
            "day",
            F.col("avg_viewer_count").cast("decimal(12,2)").alias("avg_viewer_count"),
            F.col("max_viewer_count").cast("int").alias("max_viewer_count"),
        )
        facts = facts.join(v, ["steam_appid", "day"], "left")
    return facts.select(
        "game_id",
        "steam_appid",
        "day",
        F.col("avg_player_count").cast("decimal(12,2)").alias("avg_player_count"),
        "max_player_count",
        "avg_viewer_count",
        "max_viewer_count",
    )


def price_facts(snapshots: DataFrame, dim: DataFrame, stores: DataFrame) -> DataFrame:
    """Price snapshots joined to the dimension and attached to the Steam store.

    ``price_id`` is derived from the fact grain, so it is stable across runs;
    the merge keeps an id already stored.
    """
    d = dim.select("game_id", F.col("steam_appid").alias("_dim_appid"))
    steam = stores.filter(F.col("name") == STEAM_STORE[0]).select("store_id")
    facts = snapshots.join(d, snapshots["steam_appid"] == d["_dim_appid"]).crossJoin(F.broadcast(steam.limit(1)))  # one row
    return facts.select(
        uuid_from_key("price", F.col("game_id"), F.col("store_id"), F.col("collected_at").cast("string")).alias("price_id"),
        "game_id",
        "store_id",
        "steam_appid",
        F.col("price_final").cast("decimal(10,2)").alias("price"),
        "currency",
        (F.col("discount_percent") > 0).alias("promotion_flag"),
        "collected_at",
    )


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    update: list[str],
    columns: list[str],
) -> DataFrame:
    """Keyed upsert: matched rows take ``update`` columns from ``incoming``
    (NULL included), keep the others; unmatched rows of either side stay.

    Presence markers, not ``coalesce``, decide which side a row came from, so
    a NULL in ``incoming`` does overwrite. Adds ``_change`` = ``inserted``,
    ``updated`` or ``kept``.
    """
    cur = current.select(*columns).withColumn("_in_cur", F.lit(True))
    inc = incoming.select(*columns).withColumn("_in_inc", F.lit(True))
    inc = inc.select(*[F.col(c).alias(f"_n_{c}") if c not in keys else F.col(c) for c in inc.columns])
    joined = cur.join(inc, keys, "full_outer")
    has_inc = F.col("_n__in_inc").isNotNull()
    has_cur = F.col("_in_cur").isNotNull()
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(has_inc, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(has_cur, F.col(c)).otherwise(F.col(f"_n_{c}")).alias(c))
    change = F.when(has_inc & ~F.coalesce(has_cur, F.lit(False)), F.lit("inserted")).when(has_inc, F.lit("updated")).otherwise(F.lit("kept"))
    return joined.select(*out, change.alias("_change"))


def merge_popularity(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert on ``(game_id, day)``; all four measures are overwritten, NULL included."""
    return upsert(
        current,
        incoming,
        POPULARITY_KEY,
        MEASURES,
        POPULARITY_COLUMNS,
    )


def changed_popularity(current: DataFrame, facts: DataFrame) -> DataFrame:
    """The rows of ``facts`` that ``current`` lacks or holds with another measure, with ``change``."""
    old = current.select(*POPULARITY_KEY, F.struct(*MEASURES).alias("_old"))
    change = F.when(F.col("_old").isNull(), F.lit("inserted")).when(~F.col("_old").eqNullSafe(F.struct(*MEASURES)), F.lit("updated"))
    return facts.join(old, POPULARITY_KEY, "left").withColumn("change", change).filter("change IS NOT NULL").drop("_old")


def merge_prices(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert on ``(game_id, store_id, collected_at)``; only price and flag change."""
    return upsert(current, incoming, PRICE_KEY, ["price", "promotion_flag"], PRICE_COLUMNS)
