SELECT * FROM (
    SELECT topic, "partition", "offset", value,
           CASE WHEN NOT ok THEN 'valeur JSON illisible'
                WHEN steam_appid IS NULL THEN 'steam_appid absent'
                WHEN steam_appid NOT IN (SELECT steam_appid FROM game_mapping) THEN 'steam_appid inconnu du referentiel'
                WHEN collected_at IS NULL THEN 'collected_at absent ou illisible'
                WHEN target = 'player_count_events' AND (cnt IS NULL OR cnt < 0) THEN 'player_count absent ou negatif'
                WHEN target = 'viewer_count_events' AND (cnt IS NULL OR cnt < 0) THEN 'viewer_count absent ou negatif'
                WHEN target = 'viewer_count_events' AND (stream_count IS NULL OR stream_count < 0) THEN 'stream_count absent ou negatif'
                WHEN target = 'viewer_count_events' AND twitch_game_id IS NULL THEN 'twitch_game_id absent' END AS reason
    FROM typed
) WHERE reason IS NOT NULL
