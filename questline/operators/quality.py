"""Data quality: Gold integrity checks, promotion gates, write-time constraints.

Every check is a count of violating rows, computed with fused aggregates
(one scan per table), anti joins for orphans and grouped counts for
uniqueness, then reported as one PASS / FAIL row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight Gold checks, in report order; the daily promotion enforces the
# ones marked True.
GOLD_CHECKS = [
    ("null_name", True),
    ("duplicate_appid", False),
    ("price_not_positive", True),
    ("orphan_popularity", True),
    ("orphan_prices", False),
    ("duplicate_grain", True),
    ("negative_average", True),
    ("score_out_of_range", False),
]
PROMOTION_CHECKS = [name for name, enforced in GOLD_CHECKS if enforced]


def _status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def _orphans(facts: DataFrame, dim: DataFrame) -> DataFrame:
    ids = dim.select(F.col("game_id").alias("_gid")).distinct()
    return facts.join(ids, facts["game_id"] == ids["_gid"], "left_anti")


def gold_integrity(dim: DataFrame, popularity: DataFrame, prices: DataFrame) -> DataFrame:
    """Eight violation counts over the Gold tables, each with PASS or FAIL."""
    dim_counts = dim.agg(
        F.count_if(F.col("unified_name").isNull()).alias("null_name"),
        F.count_if(
            F.col("metacritic_score").isNotNull() & ((F.col("metacritic_score") < 0) | (F.col("metacritic_score") > 100))
        ).alias("score_out_of_range"),
    )
    dup_appid = (
        dim.groupBy("steam_appid").count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("duplicate_appid"))
    )
    price_counts = prices.agg(F.count_if(F.col("price") <= 0).alias("price_not_positive"))
    pop_counts = popularity.agg(F.count_if(F.col("avg_player_count") < 0).alias("negative_average"))
    dup_grain = (
        popularity.groupBy("game_id", "day").count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("duplicate_grain"))
    )
    orphan_pop = _orphans(popularity, dim).agg(F.count(F.lit(1)).alias("orphan_popularity"))
    orphan_prices = _orphans(prices, dim).agg(F.count(F.lit(1)).alias("orphan_prices"))
    wide = (
        dim_counts.crossJoin(dup_appid)
        .crossJoin(price_counts)
        .crossJoin(pop_counts)
        .crossJoin(dup_grain)
        .crossJoin(orphan_pop)
        .crossJoin(orphan_prices)
    )
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("violations"))
                    for name, _ in GOLD_CHECKS
                ]
            )
        ).alias("c")
    ).select("c.check", "c.violations")
    return _status(stacked)


DAY_CHECKS = ["negative_average", "duplicate_grain", "orphan_popularity"]


def day_verdicts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts and violations of each day: the integrity checks whose outcome depends on that day alone."""
    known = dim.select("game_id", F.lit(True).alias("_known")).distinct()
    grain = facts.groupBy("day", "game_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("avg_player_count") < 0).alias("_negative"))
    return grain.join(known, "game_id", "left").groupBy("day").agg(
        F.sum("_n").alias("facts"),
        F.sum("_negative").alias("negative_average"),
        F.count_if(F.col("_n") > 1).alias("duplicate_grain"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("orphan_popularity"),
    )


def stored_gold_lag(verdicts: DataFrame, dim: DataFrame, as_of: Column) -> DataFrame:
    """``gold_lag`` from the stored verdicts, which have a row per promoted day."""
    days = verdicts.withColumn("day", F.when(F.col("facts") > 0, F.col("day")))
    last = days.agg(F.max("day").alias("last_day"), F.coalesce(F.max_by("facts", "day"), F.lit(0)).cast("bigint").alias("rows_last_day"))
    return last.crossJoin(dim.agg(F.count(F.lit(1)).alias("dimension_games"))).select(
        "last_day", "rows_last_day", "dimension_games", F.datediff(F.to_date(as_of), F.col("last_day")).cast("int").alias("lag_days")
    )


def promotion_gates(spark: SparkSession, player_events: DataFrame, facts: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per calendar day: stored player events and titles (before), facts (after)."""
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{first_day}', DATE'{last_day}', INTERVAL 1 DAY)) AS day"
    )
    ev = player_events.groupBy(F.to_date("collected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("steam_appid").alias("titles")
    )
    fx = facts.groupBy("day").agg(F.count(F.lit(1)).alias("facts"))
    out = days.join(ev, "day", "left").join(fx, "day", "left").select(
        "day",
        F.coalesce("events", F.lit(0).cast("long")).alias("events"),
        F.coalesce("titles", F.lit(0).cast("long")).alias("titles"),
        F.coalesce("facts", F.lit(0).cast("long")).alias("facts"),
    )
    return out.withColumn("before_ok", F.col("events") > 0).withColumn("after_ok", F.col("facts") > 0)


def table_volumes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table, one aggregate per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_lag(facts: DataFrame, dim: DataFrame, as_of: Column) -> DataFrame:
    """Last promoted day, its rows, the dimension size and the lag behind ``as_of`` in days."""
    per_day = facts.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    last = per_day.agg(F.max("day").alias("last_day"), F.max_by("n", "day").alias("rows_last_day"))
    size = dim.agg(F.count(F.lit(1)).alias("dimension_games"))
    return last.crossJoin(size).select(
        "last_day",
        F.coalesce("rows_last_day", F.lit(0).cast("long")).alias("rows_last_day"),
        "dimension_games",
        F.datediff(F.to_date(as_of), F.col("last_day")).cast("int").alias("lag_days"),
    )


def validate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Six watchlist rules over all entries, each with its violation count."""
    ids = watchlist.filter(F.col("steam_appid").isNotNull()).groupBy("steam_appid").count()
    names = watchlist.filter(F.col("unified_name").isNotNull()).groupBy("unified_name").count()
    base = watchlist.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("steam_appid").isNull()).alias("steam_appid_present"),
        F.count_if(F.col("unified_name").isNull()).alias("unified_name_present"),
        F.count_if(F.col("steam_appid") <= 0).alias("steam_appid_positive"),
    )
    dup_ids = ids.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("steam_appid_unique"))
    dup_names = names.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("unified_name_unique"))
    wide = base.crossJoin(dup_ids).crossJoin(dup_names).withColumn(
        "non_empty", F.when(F.col("_n") == 0, F.lit(1)).otherwise(F.lit(0))
    )
    rules = ["non_empty", "steam_appid_present", "unified_name_present", "steam_appid_positive", "steam_appid_unique", "unified_name_unique"]
    stacked = wide.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules])).alias("r")
    ).select("r.rule", "r.violations")
    return stacked.withColumn("passed", F.col("violations") == 0)


# ------------------------------------------------------------ write-time rules


def constraint_failures(batch: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``_failed``: the names of the rules a row breaks (empty when clean).

    A rule is a boolean column that must be true; NULL counts as broken, as a
    NOT NULL or CHECK constraint would refuse it.
    """
    failed = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return batch.withColumn("_failed", F.filter(F.array(*failed), lambda x: x.isNotNull()))


def split_valid(batch: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """``(clean rows, quarantined rows with _failed)`` under the given rules."""
    checked = constraint_failures(batch, rules)
    return checked.filter(F.size("_failed") == 0).drop("_failed"), checked.filter(F.size("_failed") > 0)


def enforce(batch: DataFrame, rules: dict[str, Column], table: str) -> DataFrame:
    """The batch, failing the job on the first row that breaks a rule."""
    checked = constraint_failures(batch, rules)
    guard = F.when(F.size("_failed") == 0, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"{table}: constraint violated: "), F.array_join("_failed", ",")))
    )
    return checked.filter(guard).drop("_failed")


def dim_games_rules() -> dict[str, Column]:
    """Write-time rules of the game dimension: required columns and id length."""
    return {
        "game_id_not_null": F.col("game_id").isNotNull(),
        "game_id_length": F.length("game_id") <= 36,
        "unified_name_not_null": F.col("unified_name").isNotNull(),
        "gold_loaded_at_not_null": F.col("gold_loaded_at").isNotNull(),
    }


def silver_rules(table: str) -> dict[str, Column]:
    """Write-time rules of the Silver tables (required columns and CHECK constraints)."""
    if table == "player_count_events":
        return {
            "steam_appid_not_null": F.col("steam_appid").isNotNull(),
            "collected_at_not_null": F.col("collected_at").isNotNull(),
            "player_count_not_negative": F.col("count") >= 0,
        }
    if table == "viewer_count_events":
        return {
            "steam_appid_not_null": F.col("steam_appid").isNotNull(),
            "twitch_game_id_not_null": F.col("twitch_game_id").isNotNull(),
            "viewer_count_not_negative": F.col("count") >= 0,
            "stream_count_not_negative": F.col("stream_count") >= 0,
        }
    if table == "price_snapshots":
        return {
            "steam_appid_not_null": F.col("steam_appid").isNotNull(),
            "price_final_not_negative": F.col("price_final") >= 0,
            "price_initial_not_negative": F.col("price_initial").isNull() | (F.col("price_initial") >= 0),
            "discount_in_range": F.col("discount_percent").between(0, 100),
            "currency_not_null": F.col("currency").isNotNull(),
        }
    if table == "reponses_brutes":
        return {
            "source_not_null": F.col("source").isNotNull(),
            "identifiant_not_null": F.col("identifiant").isNotNull(),
            "reject_has_reason": F.col("exploitable") | F.col("motif_rejet").isNotNull(),
            "usable_has_no_reason": ~F.col("exploitable") | F.col("motif_rejet").isNull(),
        }
    raise KeyError(table)


def batch_rules(target: str) -> dict[str, Column]:
    """Rules that a batch must meet before it is written to ``target``, one name per fault.

    Event and price batches carry ``_known``: whether the title is in the id map.
    """
    if target == "reponses_brutes":
        return {"reject_without_reason": F.col("exploitable") | F.col("motif_rejet").isNotNull()}
    required, amounts = {
        "player_count_events": (["player_count"], ["player_count"]),
        "viewer_count_events": (["twitch_game_id", "viewer_count", "stream_count"], ["viewer_count", "stream_count"]),
        "price_snapshots": (["price_final"], ["price_final", "price_initial"]),
    }[target]
    rules = {f"{c}_missing": F.col(c).isNotNull() for c in ["steam_appid", "collected_at", *required]}
    rules["steam_appid_unknown"] = F.col("steam_appid").isNull() | F.col("_known")
    rules |= {f"{c}_negative": F.col(c).isNull() | (F.col(c) >= 0) for c in amounts}
    if target == "price_snapshots":
        rules["discount_percent_range"] = F.col("discount_percent").isNull() | F.col("discount_percent").between(0, 100)
    return rules


def usage_by_warehouse(metering: DataFrame) -> DataFrame:
    """Credits (4 dp), first and last day per warehouse, largest consumer first.

    ``metering`` has ``warehouse_name``, ``start_time`` and ``credits_used``.
    """
    return (
        metering.groupBy("warehouse_name")
        .agg(
            F.round(F.sum(F.col("credits_used").cast("decimal(28,12)")), 4).cast("double").alias("credits"),
            F.min(F.to_date("start_time")).alias("first_day"),
            F.max(F.to_date("start_time")).alias("last_day"),
        )
        .orderBy(F.col("credits").desc_nulls_last(), "warehouse_name")
    )
