-- Stored Silver events: valid messages, first by (timestamp, partition, offset) per key.
parsed AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           json_valid(value) AND starts_with(ltrim(value), '{') AS ok,
           CASE WHEN topic = 'steam.player_count' THEN 'player_count_events' ELSE 'viewer_count_events' END AS target,
           CASE WHEN json_valid(value) THEN json_extract_string(value, '$.steam_appid') END AS appid_text,
           CASE WHEN json_valid(value) THEN json_extract_string(value, '$.collected_at') END AS ts_text,
           CASE WHEN json_valid(value) THEN json_extract_string(value,
                CASE WHEN topic = 'steam.player_count' THEN '$.player_count' ELSE '$.viewer_count' END) END AS count_text,
           CASE WHEN json_valid(value) THEN json_extract_string(value, '$.stream_count') END AS streams_text,
           CASE WHEN json_valid(value) AND topic = 'twitch.viewer_count' THEN json_extract_string(value, '$.twitch_game_id') END AS twitch_game_id
    FROM topic_messages
),
typed AS (
    SELECT *, TRY_CAST(appid_text AS BIGINT) AS steam_appid,
           CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}') THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS collected_at,
           TRY_CAST(count_text AS BIGINT) AS cnt,
           CASE WHEN topic = 'twitch.viewer_count' THEN TRY_CAST(streams_text AS INTEGER) END AS stream_count
    FROM parsed
),
valid AS (
    SELECT * FROM typed
    WHERE ok AND steam_appid IN (SELECT steam_appid FROM game_mapping)
      AND collected_at IS NOT NULL AND cnt >= 0
      AND (target = 'player_count_events' OR (stream_count >= 0 AND twitch_game_id IS NOT NULL))
),
stored AS (
    SELECT target, steam_appid, collected_at, cnt AS count, twitch_game_id, stream_count,
           "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS ingested_at
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY target, steam_appid, collected_at
                               ORDER BY "timestamp", "partition", "offset") = 1
)
