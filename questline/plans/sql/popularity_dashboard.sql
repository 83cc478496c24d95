SELECT game_id, steam_appid, unified_name, genre, critical_tier, day, avg_player_count, avg_viewer_count FROM enriched
