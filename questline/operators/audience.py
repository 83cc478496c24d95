"""What live audiences tell a publisher: peaks, lead over the players, languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.functions.numeric import half_up_mean, half_up_ratio
from questline.operators import bronze, events

PEAK_FACTOR = 2
PEAK_DAYS = 7
LAG_DAYS = 7
ENTRY_SCHEMA = "data array<struct<language: string, viewer_count: string>>"


def totals_before(rows: DataFrame) -> DataFrame:
    """Add ``samples_before`` and ``count_before``: the rows of the title that are earlier, and the sum of their counts.

    ``rows`` has ``steam_appid, at, n, count``. Each day of a title is scanned by
    itself, and the totals of the days before are added from a table with one
    row per title and day, so a title with many rows is not sorted in one task.
    """
    day = F.to_date("at")
    instant = Window.partitionBy("steam_appid", "_day").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    days = Window.partitionBy("steam_appid").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_day", day)
    daily = rows.groupBy("steam_appid", "_day").agg(F.sum("n").alias("_n"), F.sum("count").alias("_count"))
    carried = daily.select("steam_appid", "_day", F.sum("_n").over(days).alias("_n_carried"), F.sum("_count").over(days).alias("_carried"))
    within = rows.withColumn("_n_within", F.sum("n").over(instant)).withColumn("_within", F.sum("count").over(instant))
    zero = F.lit(0).cast("bigint")
    joined = within.join(carried, ["steam_appid", "_day"])
    return joined.withColumn("samples_before", F.coalesce("_n_within", zero) + F.coalesce("_n_carried", zero)).withColumn(
        "count_before", F.coalesce("_within", zero) + F.coalesce("_carried", zero)
    )


def audience_peaks(stored: DataFrame, mapping: DataFrame, factor: int = PEAK_FACTOR, days: int = PEAK_DAYS) -> DataFrame:
    """Audience samples with more than ``factor`` times the title's mean over the ``days`` before.

    The base is the difference of two running totals: all that is before the
    sample less all that is before the start of its period.
    """
    samples = events.viewer_events(stored).select("steam_appid", "collected_at", "count")
    start = F.col("collected_at") - F.make_dt_interval(days=F.lit(days))
    real = samples.select("steam_appid", "collected_at", F.col("collected_at").alias("at"), F.lit(1).cast("bigint").alias("n"), "count")
    marks = samples.select("steam_appid", "collected_at", start.alias("at"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("count"))
    totals = totals_before(real.unionByName(marks))
    sign = F.when(F.col("n") == 1, 1).otherwise(-1)
    base = totals.groupBy("steam_appid", "collected_at").agg(
        F.sum(F.col("count")).alias("viewers"),
        F.sum(sign * F.col("samples_before")).alias("base_samples"),
        F.sum(sign * F.col("count_before")).alias("_total"),
    )
    peaks = base.filter((F.col("base_samples") > 0) & (F.col("viewers") * F.col("base_samples") > factor * F.col("_total")))
    return peaks.join(mapping.select("steam_appid", "unified_name"), "steam_appid").select(
        "steam_appid", "unified_name", "collected_at", "viewers", "base_samples", half_up_mean("_total", "base_samples", 2, 12).alias("base_viewers")
    )


def audience_lead(players: DataFrame, viewers: DataFrame, mapping: DataFrame, most: int = LAG_DAYS) -> DataFrame:
    """For each title and lag in days, how its daily audience correlates with its players that many days later.

    Fewer than three pairs, or one side without any change, have no correlation.
    """
    lag = F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("lag_days")
    titles = viewers.select("steam_appid").intersect(players.select("steam_appid")).select("steam_appid", lag)
    later = players.select("steam_appid", F.col("day").alias("_later"), F.col("avg_player_count").cast("double").alias("p"))
    seen = viewers.select("steam_appid", "day", F.col("avg_viewer_count").cast("double").alias("v"), lag)
    pairs = seen.withColumn("_later", F.date_add("day", F.col("lag_days"))).join(later, ["steam_appid", "_later"])
    varies = (F.min("v") < F.max("v")) & (F.min("p") < F.max("p")) & (F.count(F.lit(1)) >= 3)
    # Spark evaluates corr before the condition, and it fails for a side without change
    correlation = F.try_divide(F.regr_sxy("v", "p"), F.sqrt(F.regr_sxx("v", "p") * F.regr_syy("v", "p")))
    found = pairs.groupBy("steam_appid", "lag_days").agg(F.count(F.lit(1)).alias("_pairs"), F.when(varies, correlation).alias("correlation"))
    return titles.join(found, ["steam_appid", "lag_days"], "left").join(mapping.select("steam_appid", "unified_name"), "steam_appid").select(
        "steam_appid", "unified_name", "lag_days", F.coalesce("_pairs", F.lit(0).cast("bigint")).alias("pairs"), "correlation"
    )


def audience_languages(calls: DataFrame, mapping: DataFrame) -> DataFrame:
    """In which languages each active title is streamed and watched, from its usable live-stream responses.

    Only the language and viewers of each stream pass the shuffle, not the responses.
    """
    count = lambda s: F.coalesce(s["viewer_count"].try_cast("bigint"), F.lit(0).cast("bigint"))
    streams = F.transform(F.from_json("charge", ENTRY_SCHEMA)["data"], lambda s: F.struct(s["language"].alias("language"), count(s).alias("viewers")))
    usable = F.col("erreur_transport").isNull() & bronze.audience_fields(F.col("charge"))["motif_rejet"].isNull()
    read = calls.filter(F.col("source") == bronze.AUDIENCE).select(*bronze.ARCHIVE_KEY, "archivee_le", "reponse_id", usable.alias("_usable"), streams.alias("_streams"))
    active = mapping.filter("is_active").select("steam_appid", "unified_name", F.col("twitch_game_id").alias("identifiant"))
    responses = bronze.first_archived(read).filter("_usable").join(active, "identifiant")
    title = ["steam_appid", "unified_name"]
    per_response = F.aggregate("_streams", F.lit(0).cast("bigint"), lambda n, s: n + s["viewers"])
    totals = responses.groupBy(*title).agg(F.count(F.lit(1)).alias("_responses"), F.sum(per_response).alias("_all"))
    spoken = responses.select(*title, F.explode("_streams").alias("s")).groupBy(*title, F.col("s.language").alias("language"))
    found = spoken.agg(F.count(F.lit(1)).alias("streams"), F.sum("s.viewers").alias("viewers"))
    return found.join(totals, title).select(
        *title, "language", "streams", "viewers",
        half_up_mean("viewers", "_responses", 2, 18).alias("avg_viewers"), half_up_ratio("viewers", "_all", 1, 5).alias("share_pct"),
    )
