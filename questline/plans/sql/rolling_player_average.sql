SELECT game_id, steam_appid, day, avg_player_count, rolling_avg, window_rows FROM rolled
