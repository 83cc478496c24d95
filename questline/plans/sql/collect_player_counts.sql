SELECT 'steam.player_count' AS topic, p.steam_appid::VARCHAR AS key, p.steam_appid, m.unified_name, p.player_count,
       p.collecte_le AS collected_at
FROM players_decoded p JOIN game_mapping m ON m.steam_appid = p.steam_appid
WHERE p.motif_rejet IS NULL
