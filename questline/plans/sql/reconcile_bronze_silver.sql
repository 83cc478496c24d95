, a AS (SELECT steam_appid, collecte_le AS collected_at, player_count::BIGINT AS bronze_count
        FROM players_decoded WHERE motif_rejet IS NULL AND steam_appid IN (SELECT steam_appid FROM game_mapping)),
b AS (SELECT steam_appid, collected_at, count AS stream_count FROM stored WHERE target = 'player_count_events')
SELECT coalesce(a.steam_appid, b.steam_appid) AS steam_appid, coalesce(a.collected_at, b.collected_at) AS collected_at,
       bronze_count, stream_count,
       CASE WHEN stream_count IS NULL THEN 'bronze_only' WHEN bronze_count IS NULL THEN 'stream_only' ELSE 'different' END AS status
FROM a FULL OUTER JOIN b ON a.steam_appid = b.steam_appid AND a.collected_at = b.collected_at
WHERE bronze_count IS DISTINCT FROM stream_count
