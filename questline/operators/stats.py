"""Aggregates over stored events: daily statistics, volumes and delays.

All aggregates are hash aggregates with partial (map-side) combining, so a
title holding a large share of the events is pre-aggregated in every task
before the shuffle. Means are exact half-up roundings of integer sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.functions.numeric import half_up_scaled
from questline.operators.events import player_events, viewer_events

DAY_ACCURACY = 1000  # percentile_approx accuracy: rank error at most n / 1000
HLL_LG_K = 15  # log2 of HLL sketch buckets: about 0.6 % standard error, exact when small


def _mapping_names(mapping: DataFrame) -> DataFrame:
    return mapping.select("steam_appid", "unified_name")


def daily_player_figures(stored: DataFrame) -> DataFrame:
    """Per title and UTC day: mean (half up, 2 dp), max, min and samples (no name lookup)."""
    daily = (
        player_events(stored)
        .groupBy("steam_appid", F.to_date("collected_at").alias("day"))
        .agg(
            F.sum("count").alias("_total"),
            F.count(F.lit(1)).alias("samples"),
            F.max("count").alias("max_player_count"),
            F.min("count").alias("min_player_count"),
        )
    )
    return daily.select(
        "steam_appid",
        "day",
        half_up_scaled("_total", "samples", 2, 1, 12).alias("avg_player_count"),
        "max_player_count",
        "min_player_count",
        "samples",
    )


def daily_player_stats(stored: DataFrame, mapping: DataFrame) -> DataFrame:
    """Daily player figures with the title's name from the id map."""
    return daily_player_figures(stored).join(_mapping_names(mapping), "steam_appid").select(
        "steam_appid", "unified_name", "day", "avg_player_count", "max_player_count", "min_player_count", "samples"
    )


def daily_viewer_figures(stored: DataFrame) -> DataFrame:
    """Per title and UTC day: mean and max viewers, mean streams, samples (no name lookup)."""
    daily = (
        viewer_events(stored)
        .groupBy("steam_appid", F.to_date("collected_at").alias("day"))
        .agg(
            F.sum("count").alias("_viewers"),
            F.sum("stream_count").alias("_streams"),
            F.count(F.lit(1)).alias("samples"),
            F.max("count").alias("max_viewer_count"),
        )
    )
    return daily.select(
        "steam_appid",
        "day",
        half_up_scaled("_viewers", "samples", 2, 1, 12).alias("avg_viewer_count"),
        "max_viewer_count",
        half_up_scaled("_streams", "samples", 2, 1, 12).alias("avg_stream_count"),
        "samples",
    )


def daily_viewer_stats(stored: DataFrame, mapping: DataFrame) -> DataFrame:
    """Daily audience figures with the title's name from the id map."""
    return daily_viewer_figures(stored).join(_mapping_names(mapping), "steam_appid").select(
        "steam_appid", "unified_name", "day", "avg_viewer_count", "max_viewer_count", "avg_stream_count", "samples"
    )


def hourly_volume(stored: DataFrame, start: Column, end: Column) -> DataFrame:
    """Stored player events per UTC hour in ``[start, end)``; empty hours absent."""
    ev = player_events(stored).filter((F.col("collected_at") >= start) & (F.col("collected_at") < end))
    return (
        ev.groupBy(F.date_trunc("hour", "collected_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("hour")
    )


def approx_daily_distinct_titles(stored: DataFrame) -> DataFrame:
    """Distinct titles per UTC day from mergeable HLL sketches, plus exact event counts."""
    return (
        player_events(stored)
        .groupBy(F.to_date("collected_at").alias("day"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("steam_appid", HLL_LG_K)).alias("titles_estimate"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def _delay_micros() -> Column:
    return F.unix_micros("ingested_at") - F.unix_micros("collected_at")


def _half_up_seconds(micros: Column) -> Column:
    """Seconds rounded half up to 2 decimals from a (possibly fractional) microsecond value."""
    return F.round(micros.cast("decimal(38,6)") / F.lit(1_000_000), 2).cast("decimal(12,2)")


BAND_ACCURACY = 100_000  # sketch accuracy of the exact percentile: the band holds ~4n / this values


def percentile_cont(values: DataFrame, col: str, q: float, accuracy: int = BAND_ACCURACY) -> DataFrame:
    """One row, ``value``: the continuous percentile ``q`` of ``col``, exact (NULL when empty).

    The answer interpolates between the order statistics at ranks
    ``floor(q * (n - 1))`` and ``ceil(q * (n - 1))``, as ``percentile`` does.
    ``percentile`` keeps every distinct value in one buffer, which for a
    global figure means one task; here a quantile sketch brackets the two
    ranks, only the values inside that band are counted (grouped by value,
    so a repeated value is one row) and the rank of each is its count of
    smaller values. The band holds about ``4n / accuracy`` distinct values.
    If it ever missed the ranks the query would fail rather than answer.
    ``values`` is read several times: pass a materialised table.
    """
    vals = values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return vals.sparkSession.createDataFrame([(None,)], "value double")
    pos = (n - 1) * q
    lower, higher = math.floor(pos), math.ceil(pos)
    # the sketch's rank error is at most n / accuracy; the margin covers it and the rounding of ranks
    margin = 2.0 / accuracy + 2.0 / n
    bounds = vals.agg(
        F.percentile_approx("v", [max(0.0, q - margin), min(1.0, q + margin)], accuracy).alias("_b")
    ).select(F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = vals.crossJoin(bounds)
    below = tagged.agg(F.count_if(F.col("v") < F.col("_lo")).alias("_below"))
    band = tagged.filter((F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))).groupBy("v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    running = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = band.crossJoin(below).select(
        "v", (F.col("_below") + F.sum("_c").over(running) - F.col("_c")).alias("_start"), "_c"
    )

    def at(rank: int) -> Column:
        hit = (F.col("_start") <= rank) & (F.lit(rank) < F.col("_start") + F.col("_c"))
        return F.max(F.when(hit, F.col("v")))

    keys = ranked.agg(at(lower).alias("_lk"), at(higher).alias("_hk"))
    lk, hk = F.col("_lk").cast("double"), F.col("_hk").cast("double")
    interpolated = F.lit(float(higher) - pos) * lk + F.lit(pos - float(lower)) * hk
    value = F.when((F.lit(higher == lower)) | (lk == hk), lk).otherwise(interpolated)
    missed = F.col("_lk").isNull() | F.col("_hk").isNull()
    return keys.select(
        F.when(missed, F.raise_error(F.lit("percentile band missed the target ranks"))).otherwise(value).alias("value")
    )


def latency(stored: DataFrame, as_of: Column) -> DataFrame:
    """Count, mean, max and continuous p95 of ingestion delay over the 24 h before ``as_of``.

    The mean is exact (integer microseconds, half up); p95 interpolates
    linearly between order statistics, as ``percentile_cont`` does, computed
    without gathering the delays in one task. The window's delays are
    written to the checkpoint folder once and read by each figure.
    """
    from questline.session import checkpoint_root

    ev = player_events(stored).filter(
        (F.col("collected_at") > as_of - F.expr("INTERVAL 24 HOURS")) & (F.col("collected_at") <= as_of)
    )
    checkpoint_root(stored.sparkSession)
    delays = ev.select(_delay_micros().alias("d")).checkpoint(eager=True)
    agg = delays.agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("d").alias("_sum"),
        F.max("d").alias("_max"),
    )
    p95 = percentile_cont(delays, "d", 0.95)
    return agg.crossJoin(p95).select(
        "samples",
        half_up_scaled("_sum", "samples * 1000000", 2, 1, 12).alias("mean_s"),
        _half_up_seconds(F.col("_max")).alias("max_s"),
        _half_up_seconds(F.col("value")).alias("p95_s"),
    )


def approx_latency_p95(stored: DataFrame) -> DataFrame:
    """Approximate p95 delay per UTC day (bounded-memory quantile sketch), exact sample count."""
    ev = player_events(stored).select(
        F.to_date("collected_at").alias("day"), (_delay_micros() / F.lit(1_000_000.0)).alias("d")
    )
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("d", 0.95, DAY_ACCURACY).alias("p95_s_estimate"),
    )
