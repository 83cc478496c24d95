SELECT s.steam_appid, m.unified_name, (s.collected_at AT TIME ZONE 'UTC')::DATE AS day,
       round(sum(s.count)::DECIMAL(38, 6) / count(*), 2)::DECIMAL(12, 2) AS avg_viewer_count,
       max(s.count) AS max_viewer_count,
       round(sum(s.stream_count)::DECIMAL(38, 6) / count(*), 2)::DECIMAL(12, 2) AS avg_stream_count,
       count(*) AS samples
FROM stored s JOIN game_mapping m USING (steam_appid)
WHERE s.target = 'viewer_count_events'
GROUP BY ALL
