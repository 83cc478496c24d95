"""Questions of publishers and analysts over one folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questline.operators import audience, bronze, events, market
from questline.plans.platform import Platform


def audience_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Moments when a title draws far more live viewers than over the week before."""
    p = Platform(spark, folder)
    return audience.audience_peaks(p.stored, p.mapping)


def audience_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a title's live audience runs ahead of its player count, and by how many days."""
    p = Platform(spark, folder)
    return audience.audience_lead(p.player_figures, p.viewer_figures, p.mapping)


def audience_languages(spark: SparkSession, folder: str) -> DataFrame:
    """In which languages each title is streamed and watched."""
    p = Platform(spark, folder)
    return audience.audience_languages(p.tables.reponses_brutes, p.mapping)


def game_market_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue data, players, viewers and the price in force for every game and day."""
    p = Platform(spark, folder)
    return market.market_sheet(p.stored_popularity(), p.dim, p.price_snapshots)


def trace_daily_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample behind a promoted daily average, with its message and archived response."""
    p = Platform(spark, folder)
    valid = events.valid_rows(events.validate(events.parse_messages(p.tables.topic_messages), p.mapping))
    keys = bronze.first_archived(p.tables.reponses_brutes.select(*bronze.ARCHIVE_KEY, "archivee_le", "reponse_id"))
    return market.trace_figures(valid, p.popularity, p.decoded(bronze.PLAYERS), p.decoded(bronze.AUDIENCE), keys)
