SELECT 'players' AS feed, steam_appid, collecte_le AS collected_at, player_count,
       NULL::VARCHAR AS twitch_game_id, NULL::BIGINT AS viewer_count, NULL::INTEGER AS stream_count,
       NULL::DECIMAL(10, 2) AS price_final, NULL::DECIMAL(10, 2) AS price_initial, NULL::SMALLINT AS discount_percent,
       NULL::VARCHAR AS currency
FROM players_decoded WHERE motif_rejet IS NULL AND steam_appid IN (SELECT steam_appid FROM game_mapping)
UNION ALL
SELECT 'viewers', m.steam_appid, a.collecte_le, NULL, a.twitch_game_id, a.viewer_count, a.stream_count, NULL, NULL, NULL, NULL
FROM audience_decoded a JOIN game_mapping m ON m.twitch_game_id = a.twitch_game_id AND m.is_active
WHERE a.motif_rejet IS NULL
UNION ALL
SELECT 'prices', steam_appid, collected_at, NULL, NULL, NULL, NULL, price_final, price_initial, discount_percent, currency
FROM snapshots
