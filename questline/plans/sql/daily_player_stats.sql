SELECT s.steam_appid, m.unified_name, (s.collected_at AT TIME ZONE 'UTC')::DATE AS day,
       round(sum(s.count)::DECIMAL(38, 6) / count(*), 2)::DECIMAL(12, 2) AS avg_player_count,
       max(s.count) AS max_player_count, min(s.count) AS min_player_count, count(*) AS samples
FROM stored s JOIN game_mapping m USING (steam_appid)
WHERE s.target = 'player_count_events'
GROUP BY ALL
