SELECT 'twitch.viewer_count' AS topic, m.steam_appid::VARCHAR AS key, m.steam_appid, a.twitch_game_id, m.unified_name,
       a.viewer_count, a.stream_count, a.truncated, a.collecte_le AS collected_at
FROM audience_decoded a JOIN game_mapping m ON m.twitch_game_id = a.twitch_game_id AND m.is_active
WHERE a.motif_rejet IS NULL
