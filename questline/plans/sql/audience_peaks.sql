SELECT e.steam_appid, m.unified_name, e.collected_at, any_value(e.count) AS viewers, count(*) AS base_samples,
       CAST(round(sum(b.count)::DECIMAL(38, 6) / count(*), 2) AS DECIMAL(12, 2)) AS base_viewers
FROM stored e
JOIN stored b ON b.target = e.target AND b.steam_appid = e.steam_appid
     AND b.collected_at < e.collected_at AND b.collected_at >= e.collected_at - INTERVAL 168 HOURS
JOIN game_mapping m ON m.steam_appid = e.steam_appid
WHERE e.target = 'viewer_count_events'
GROUP BY e.steam_appid, m.unified_name, e.collected_at
HAVING any_value(e.count) * count(*) > 2 * sum(b.count)
