"""The platform's derived tables over one folder of inputs, built lazily.

``Platform(spark, folder)`` wires the operators together the way the jobs
do: landed calls -> Bronze archive -> decoded feeds; event stream -> stored
Silver events -> daily statistics; id map + game dimension -> merged Gold
dimension -> popularity and price facts. Every attribute is a lazy
DataFrame, so each query only runs the part of the graph it reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.functions.time import as_timestamp
from questline.operators import bronze, events, gold, quality, stats
from questline.session import checkpoint_root
from questline.sources.tables import Tables

# Reporting instant used when a job is given none: the end of the sampled month.
DEFAULT_AS_OF = "2026-03-31T00:00:00+00:00"

PRICE_SNAPSHOT_COLUMNS = [
    "steam_appid",
    "collected_at",
    "price_final",
    "price_initial",
    "discount_percent",
    "currency",
]


class Platform:
    """Lazy derived tables of one input folder at one reporting instant."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: str = DEFAULT_AS_OF,
        silver: str | None = None,
        archive: DataFrame | None = None,
    ):
        """``silver`` names a folder where the ingestion stream already wrote the
        event tables; without it the stored events are derived from the topic.
        ``archive`` is a written Bronze archive to decode; without it the
        feeds are decoded from the landed calls."""
        self.spark = spark
        self.folder = folder
        self.as_of_text = as_of
        self.silver = silver
        self.written_archive = archive
        self.tables = Tables(spark, folder)

    @property
    def as_of(self) -> Column:
        return as_timestamp(self.as_of_text)

    # ------------------------------------------------------------ Bronze

    @cached_property
    def archive_full(self) -> DataFrame:
        if self.written_archive is not None:
            return self.written_archive
        return bronze.archive_full(self.tables.reponses_brutes)

    def decoded(self, source: str) -> DataFrame:
        """The decoder's rows of one source: from the written archive when given,
        else straight from the landed calls (payloads parsed below the dedupe)."""
        if self.written_archive is not None:
            return bronze.DECODERS[source](self.written_archive)
        return bronze.decode_calls(self.tables.reponses_brutes, source)

    @cached_property
    def archive(self) -> DataFrame:
        return self.archive_full.select(*bronze.ARCHIVE_COLUMNS)

    @cached_property
    def mapping(self) -> DataFrame:
        return self.tables.game_mapping

    def _mapped(self, decoded: DataFrame) -> DataFrame:
        ids = self.mapping.select(F.col("steam_appid").alias("_mid"))
        return decoded.join(ids, decoded["steam_appid"] == ids["_mid"], "left_semi")

    @cached_property
    def player_samples(self) -> DataFrame:
        """Usable player samples of mapped titles, as the collection job publishes them."""
        dec = self.decoded(bronze.PLAYERS).filter(F.col("motif_rejet").isNull())
        return self._mapped(dec)

    @cached_property
    def audience_samples(self) -> DataFrame:
        """Usable audience samples matched to active titles by Twitch id (one row per match)."""
        dec = self.decoded(bronze.AUDIENCE).filter(F.col("motif_rejet").isNull())
        active = self.mapping.filter(F.col("is_active") & F.col("twitch_game_id").isNotNull()).select(
            "steam_appid", F.col("twitch_game_id").alias("_tid"), "unified_name"
        )
        return dec.join(active, dec["twitch_game_id"] == active["_tid"]).drop("_tid")

    @cached_property
    def price_samples(self) -> DataFrame:
        """Usable price rows of mapped titles (before the snapshot table's rules)."""
        dec = self.decoded(bronze.PRICES).filter(F.col("motif_rejet").isNull())
        return self._mapped(dec).withColumnRenamed("collecte_le", "collected_at")

    @cached_property
    def price_snapshots(self) -> DataFrame:
        """The price snapshot table: rows breaking its rules are set aside."""
        clean, _ = quality.split_valid(self.price_samples, quality.silver_rules("price_snapshots"))
        return clean.select(*PRICE_SNAPSHOT_COLUMNS)

    @cached_property
    def price_rejects(self) -> DataFrame:
        """Decoded price rows the snapshot table refuses, with the broken rules."""
        _, refused = quality.split_valid(self.price_samples, quality.silver_rules("price_snapshots"))
        return refused.select(*PRICE_SNAPSHOT_COLUMNS, F.col("_failed").alias("failed_rules"))

    # ------------------------------------------------------------ Silver

    @cached_property
    def stored(self) -> DataFrame:
        if self.silver is not None:
            from questline.streaming.ingest import IngestPaths, stored_table

            return stored_table(self.spark, IngestPaths(self.silver))
        return events.stored_events(self.tables.topic_messages, self.mapping)

    @cached_property
    def daily_players(self) -> DataFrame:
        return stats.daily_player_stats(self.stored, self.mapping)

    @cached_property
    def daily_viewers(self) -> DataFrame:
        return stats.daily_viewer_stats(self.stored, self.mapping)

    @cached_property
    def player_figures(self) -> DataFrame:
        """Daily player figures of stored events (all of them are mapped titles)."""
        return stats.daily_player_figures(self.stored)

    @cached_property
    def viewer_figures(self) -> DataFrame:
        return stats.daily_viewer_figures(self.stored)

    # ------------------------------------------------------------ Gold

    @cached_property
    def dim(self) -> DataFrame:
        return gold.merge_dim_games(self.tables.dim_games, self.mapping, self.as_of)

    @cached_property
    def stores(self) -> DataFrame:
        return gold.merge_dim_stores(gold.empty_stores(self.spark), gold.steam_store(self.spark))

    @cached_property
    def popularity(self) -> DataFrame:
        return gold.popularity_facts(self.player_figures, self.dim, self.viewer_figures)

    @cached_property
    def prices(self) -> DataFrame:
        return gold.price_facts(self.price_snapshots, self.dim, self.stores)

    def stored_popularity(self) -> DataFrame:
        """The popularity fact computed once and written to the checkpoint folder.

        For queries that read the fact in several branches (the latest day and
        the ranking, or several checks): without it each branch would scan and
        deduplicate the events again. The fact is one row per title and day.
        """
        checkpoint_root(self.spark)
        return self.popularity.checkpoint(eager=True)
