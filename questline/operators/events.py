"""Silver events: decoding, validating and deduplicating the event stream.

Messages carry Kafka's columns (``topic, partition, offset, key, value,
timestamp``). The topic picks the target table; an unknown topic fails the
job. A valid message parses, names a mapped ``steam_appid``, carries an
ISO-8601 ``collected_at`` and a non-negative count (viewer events also need
``twitch_game_id``) that the tables can hold. Invalid messages go to quarantine
with the first failed rule. Among valid messages the first by ``(timestamp, partition, offset)``
wins on ``(target, steam_appid, collected_at)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLAYER_TOPIC = "steam.player_count"
VIEWER_TOPIC = "twitch.viewer_count"
PLAYER_TARGET = "player_count_events"
VIEWER_TARGET = "viewer_count_events"
TOPIC_TARGETS = {PLAYER_TOPIC: PLAYER_TARGET, VIEWER_TOPIC: VIEWER_TARGET}

EVENT_KEY = ["target", "steam_appid", "collected_at"]
STORED_COLUMNS = [
    "target",
    "steam_appid",
    "collected_at",
    "count",
    "twitch_game_id",
    "stream_count",
    "kafka_partition",
    "kafka_offset",
    "ingested_at",
]

# Quarantine reasons, one per validation rule, in the order they are tested.
REASON_UNPARSEABLE = "valeur JSON illisible"
REASON_NO_APPID = "steam_appid absent"
REASON_UNKNOWN_APPID = "steam_appid inconnu du referentiel"
REASON_BAD_TIMESTAMP = "collected_at absent ou illisible"
REASON_BAD_PLAYERS = "player_count absent ou negatif"
REASON_BAD_VIEWERS = "viewer_count absent ou negatif"
REASON_BAD_STREAMS = "stream_count absent ou negatif"
REASON_NO_TWITCH_ID = "twitch_game_id absent"
REASON_OUT_OF_RANGE = "compteur hors de portee des tables"

MOST = 2**31 - 1  # the daily figures and facts hold counts as 32-bit integers

_EVENT_SCHEMA = (
    "steam_appid string, unified_name string, twitch_game_id string, "
    "player_count string, viewer_count string, stream_count string, collected_at string, "
    "_corrupt_record string"
)
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


def _unknown_topic_guard(topic: Column) -> Column:
    """True for known topics; raises for any other topic (fails the batch)."""
    return F.when(topic.isin(*TOPIC_TARGETS), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("unknown topic: "), F.coalesce(topic, F.lit("NULL"))))
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode the JSON value of each message (topics checked, nothing dropped)."""
    j = F.from_json(F.col("value"), _EVENT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    parsed_ok = j.isNotNull() & j["_corrupt_record"].isNull() & F.startswith(F.ltrim(F.col("value")), F.lit("{"))
    ts_text = j["collected_at"]
    collected = F.when(ts_text.rlike(_ISO_INSTANT), ts_text.try_cast("timestamp"))
    return messages.filter(_unknown_topic_guard(F.col("topic"))).select(
        "topic",
        "partition",
        "offset",
        "value",
        "timestamp",
        parsed_ok.alias("_parsed"),
        F.when(F.col("topic") == PLAYER_TOPIC, F.lit(PLAYER_TARGET)).otherwise(F.lit(VIEWER_TARGET)).alias("target"),
        j["steam_appid"].try_cast("bigint").alias("steam_appid"),
        collected.alias("collected_at"),
        F.when(F.col("topic") == PLAYER_TOPIC, j["player_count"]).otherwise(j["viewer_count"]).try_cast("bigint").alias("count"),
        F.when(F.col("topic") == VIEWER_TOPIC, j["stream_count"].try_cast("int")).alias("stream_count"),
        F.when(F.col("topic") == VIEWER_TOPIC, j["twitch_game_id"]).alias("twitch_game_id"),
    )


def validate(parsed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a valid message) to parsed messages.

    Membership in the id map is a left join on its key (``steam_appid`` is
    unique there, so no message is repeated); the map grows with the number of
    titles, and Spark broadcasts it only while its estimated size stays under
    the broadcast threshold, falling back to a sort-merge join beyond it.
    """
    ids = mapping.select(F.col("steam_appid").alias("_known_id"))
    joined = parsed.join(ids, parsed["steam_appid"] == ids["_known_id"], "left")
    is_viewer = F.col("target") == VIEWER_TARGET
    reason = (
        F.when(~F.col("_parsed"), F.lit(REASON_UNPARSEABLE))
        .when(F.col("steam_appid").isNull(), F.lit(REASON_NO_APPID))
        .when(F.col("_known_id").isNull(), F.lit(REASON_UNKNOWN_APPID))
        .when(F.col("collected_at").isNull(), F.lit(REASON_BAD_TIMESTAMP))
        .when(~is_viewer & (F.col("count").isNull() | (F.col("count") < 0)), F.lit(REASON_BAD_PLAYERS))
        .when(is_viewer & (F.col("count").isNull() | (F.col("count") < 0)), F.lit(REASON_BAD_VIEWERS))
        .when(is_viewer & (F.col("stream_count").isNull() | (F.col("stream_count") < 0)), F.lit(REASON_BAD_STREAMS))
        .when(is_viewer & F.col("twitch_game_id").isNull(), F.lit(REASON_NO_TWITCH_ID))
        .when(F.col("count") > MOST, F.lit(REASON_OUT_OF_RANGE))
    )
    return joined.withColumn("reason", reason).drop("_known_id")


def quarantine(validated: DataFrame, *more: str) -> DataFrame:
    """Messages refused by validation, with the first failed rule and ``more`` of their columns."""
    return validated.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason", *more)


def valid_rows(validated: DataFrame) -> DataFrame:
    """Valid messages shaped as stored rows (before deduplication)."""
    return validated.filter(F.col("reason").isNull()).select(
        "target",
        "steam_appid",
        "collected_at",
        "count",
        "twitch_game_id",
        "stream_count",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ingested_at"),
    )


def first_write_wins(rows: DataFrame) -> DataFrame:
    """One row per ``(target, steam_appid, collected_at)``: the earliest message.

    Keys include the sampling instant, so even a title holding a large share
    of the rows spreads over many small groups.
    """
    w = Window.partitionBy(*EVENT_KEY).orderBy("ingested_at", "kafka_partition", "kafka_offset")
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def stored_events(messages: DataFrame, mapping: DataFrame) -> DataFrame:
    """The rows the ingestion stores for a set of messages (batch form)."""
    return first_write_wins(valid_rows(validate(parse_messages(messages), mapping))).select(*STORED_COLUMNS)


def player_events(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col("target") == PLAYER_TARGET)


def viewer_events(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col("target") == VIEWER_TARGET)


def duplicate_counts(messages: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per topic: messages read, quarantined, stored and duplicates absorbed."""
    validated = validate(parse_messages(messages), mapping)
    per_topic = validated.groupBy("topic").agg(
        F.count(F.lit(1)).alias("read"), F.count_if(F.col("reason").isNotNull()).alias("quarantined")
    )
    stored = (
        first_write_wins(valid_rows(validated))
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    topics = F.create_map(*[x for t, tgt in TOPIC_TARGETS.items() for x in (F.lit(tgt), F.lit(t))])
    stored = stored.select(topics[F.col("target")].alias("topic"), "stored")
    return (
        per_topic.join(stored, "topic", "left")
        .select(
            "topic",
            "read",
            "quarantined",
            F.coalesce(F.col("stored"), F.lit(0).cast("long")).alias("stored"),
        )
        .withColumn("duplicates", F.col("read") - F.col("quarantined") - F.col("stored"))
    )
