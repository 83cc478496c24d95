SELECT CAST(row_number() OVER (ORDER BY avg_player_count DESC, day DESC, unified_name, steam_appid) AS INTEGER) AS position,
       unified_name, steam_appid, day, avg_player_count
FROM enriched WHERE avg_player_count IS NOT NULL
ORDER BY avg_player_count DESC, day DESC, unified_name, steam_appid LIMIT 3
