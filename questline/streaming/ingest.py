"""Streaming ingestion of the event topics into the Silver event tables.

``readStream`` over the topic (Kafka, or a folder of Parquet files with
Kafka's columns) -> ``foreachBatch``: route by topic (an unknown topic fails
the batch), validate, quarantine refused messages, keep the first message
per key within the batch, and append only keys not already stored. The
stream checkpoint records progress after the batch's writes, so a batch
replayed after a crash writes nothing twice. Any lateness is accepted: the
key holds forever, so no watermark drops late rows; the anti join reads only
the day partitions the batch touches.

Optionally the batch also refreshes the daily player statistics of the
``(title, day)`` pairs it touched, and the hourly summaries of the hours it
touched, recomputed from the stored events, so late events update old days and
a replayed batch changes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators import events
from questline.sources.lake import append_new, merge_table, read_or_none, touched_values
from questline.session import checkpoint_root
from questline.sources.runlog import RunLog
from questline.sources.topics import MESSAGE_DDL
from questline.streaming.summaries import refresh_summaries

CONSUMER_COMPONENT = "kafka_to_postgres"
BATCH_FILES = 64
STORED_KEY = ["steam_appid", "collected_at"]
SENT_ORDER = ["ingested_at", "kafka_partition", "kafka_offset"]
BATCH_OFFSETS = 50_000
DAILY_STATS_DDL = (
    "steam_appid bigint, day date, total bigint, samples bigint, max_player_count bigint, min_player_count bigint"
)


@dataclass
class IngestPaths:
    root: str

    def __post_init__(self):
        self.players = os.path.join(self.root, events.PLAYER_TARGET)
        self.viewers = os.path.join(self.root, events.VIEWER_TARGET)
        self.quarantine = os.path.join(self.root, "quarantine")
        self.daily_stats = os.path.join(self.root, "daily_player_stats")
        self.summaries = os.path.join(self.root, "hourly_summaries")
        self.runs = os.path.join(self.root, "run_events")
        self.checkpoint = os.path.join(self.root, "_checkpoint")

    def target(self, name: str) -> str:
        return self.players if name == events.PLAYER_TARGET else self.viewers


def message_stream(
    spark: SparkSession,
    source: str,
    kafka_options: dict[str, str] | None = None,
    files_per_batch: int = BATCH_FILES,
) -> DataFrame:
    """The topic as a streaming DataFrame with Kafka's columns.

    ``source`` is a folder of Parquet message files, or a pattern for files or folders.
    """
    if kafka_options is not None:
        opts = {"maxOffsetsPerTrigger": str(BATCH_OFFSETS), **kafka_options}
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            "topic",
            "partition",
            "offset",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "timestamp",
        )
    return spark.readStream.schema(MESSAGE_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def refresh_daily_stats(spark: SparkSession, paths: IngestPaths, touched: DataFrame) -> None:
    """Recompute and upsert the daily player figures of the touched ``(steam_appid, day)`` pairs."""
    stored = spark.read.parquet(paths.players)
    days = [r[0] for r in touched.select("day").distinct().collect()]
    ev = stored.filter(F.col("day").isin(days)).join(touched, ["steam_appid", "day"], "left_semi")
    fresh = ev.groupBy("steam_appid", "day").agg(
        F.sum("count").alias("total"),
        F.count(F.lit(1)).alias("samples"),
        F.max("count").alias("max_player_count"),
        F.min("count").alias("min_player_count"),
    )

    def replace(cur: DataFrame, inc: DataFrame) -> DataFrame:
        kept = cur.join(inc.select("steam_appid", "day"), ["steam_appid", "day"], "left_anti").withColumn("_change", F.lit("kept"))
        return kept.unionByName(inc.withColumn("_change", F.lit("updated")))

    merge_table(
        spark,
        paths.daily_stats,
        fresh,
        ["steam_appid", "day"],
        replace,
        partition_by="day",
        empty=spark.createDataFrame([], DAILY_STATS_DDL),
    )


def replace_later(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Let messages that were sent before the stored one of their key take its place.

    Topics seldom deliver out of order across batches, so the days of the batch are
    searched first, and only days with such a message are written again.
    """
    stored = read_or_none(spark, path)
    if stored is None:
        return
    order = F.struct(*SENT_ORDER)
    known = stored.filter(F.col("day").isin(touched_values(rows, "day"))).select(*STORED_KEY, order.alias("_stored"))
    earlier = rows.join(known, STORED_KEY).filter(order < F.col("_stored")).drop("_stored").checkpoint(eager=True)
    if earlier.isEmpty():
        return

    def first(current: DataFrame, incoming: DataFrame) -> DataFrame:
        kept = current.join(incoming.select(*STORED_KEY), STORED_KEY, "left_anti").withColumn("_change", F.lit("kept"))
        return kept.unionByName(incoming.withColumn("_change", F.lit("updated")))

    merge_table(spark, path, earlier, STORED_KEY, first, partition_by="day", check_unique=False)


def ingest_batch(spark: SparkSession, batch: DataFrame, mapping: DataFrame, paths: IngestPaths, with_stats: bool = False, with_summaries: bool = False) -> dict[str, int]:
    """Validate, quarantine and store one micro-batch; return its counters."""
    checkpoint_root(spark)
    validated = events.validate(events.parse_messages(batch), mapping).checkpoint(eager=True)
    refused = events.quarantine(validated, "timestamp")
    q = append_new(spark, paths.quarantine, refused, ["topic", "partition", "offset"])
    # deduplicated once: each target's append reads it twice (touched days, then the write)
    rows = (
        events.first_write_wins(events.valid_rows(validated))
        .withColumn("day", F.to_date("collected_at"))
        .checkpoint(eager=True)
    )
    written = 0
    for target in (events.PLAYER_TARGET, events.VIEWER_TARGET):
        part = rows.filter(F.col("target") == target).drop("target")
        replace_later(spark, paths.target(target), part)
        r = append_new(spark, paths.target(target), part, STORED_KEY, "day", prune_on="day")
        written += r.written
    if with_stats and read_or_none(spark, paths.players) is not None:
        touched = rows.filter(F.col("target") == events.PLAYER_TARGET).select("steam_appid", "day").distinct()
        refresh_daily_stats(spark, paths, touched)
    days = touched_values(rows, "day") if with_summaries else []
    if days:
        refresh_summaries(spark, paths.summaries, stored_table(spark, paths, days), rows)
    return {"read": validated.count(), "quarantined": q.written, "written": written}


def run_ingestion(
    spark: SparkSession,
    source: str,
    mapping: DataFrame,
    paths: IngestPaths,
    drain: bool = True,
    with_stats: bool = False,
    with_summaries: bool = False,
    files_per_batch: int = BATCH_FILES,
    kafka_options: dict[str, str] | None = None,
):
    """Start the ingestion stream; with ``drain`` process what is available, then stop.

    Returns the streaming query (already finished when draining). Each batch
    logs a consumer run with messages read and rows written.
    """
    log = RunLog(spark, paths.runs)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = log.start(CONSUMER_COMPONENT)
        try:
            counts = ingest_batch(spark, batch, mapping, paths, with_stats, with_summaries)
        except Exception as exc:
            log.finish(run_id, CONSUMER_COMPONENT, False, error=f"{type(exc).__name__}: {exc}")
            raise
        log.finish(run_id, CONSUMER_COMPONENT, True, records_in=counts["read"], records_written=counts["written"])

    writer = (
        message_stream(spark, source, kafka_options, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", paths.checkpoint)
    )
    if drain:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    else:
        query = writer.trigger(processingTime="30 seconds").start()
    return query


def stored_table(spark: SparkSession, paths: IngestPaths, days: list | None = None) -> DataFrame:
    """Both event tables, or their partitions of ``days``, as one DataFrame with a ``target`` column."""
    parts = []
    for target in (events.PLAYER_TARGET, events.VIEWER_TARGET):
        df = read_or_none(spark, paths.target(target))
        if df is not None:
            df = df if days is None else df.filter(F.col("day").isin(days))
            parts.append(df.withColumn("target", F.lit(target)).select(*events.STORED_COLUMNS))
    if not parts:
        return spark.createDataFrame(
            [],
            "target string, steam_appid bigint, collected_at timestamp, count bigint, twitch_game_id string, "
            "stream_count int, kafka_partition int, kafka_offset bigint, ingested_at timestamp",
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_stats_table(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The maintained daily player statistics with exact half-up means."""
    from questline.functions.numeric import half_up_mean

    df = read_or_none(spark, paths.daily_stats)
    if df is None:
        df = spark.createDataFrame([], DAILY_STATS_DDL)
    return df.select(
        "steam_appid",
        "day",
        half_up_mean("total", "samples", 2, 12).alias("avg_player_count"),
        "max_player_count",
        "min_player_count",
        "samples",
    )


