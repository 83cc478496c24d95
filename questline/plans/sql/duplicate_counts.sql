, r AS (
    SELECT topic, count(*) AS read,
           count(*) FILTER (WHERE topic NOT IN (SELECT topic FROM valid) OR NOT EXISTS (
               SELECT 1 FROM valid v WHERE v.topic = t.topic AND v."partition" = t."partition" AND v."offset" = t."offset")) AS quarantined
    FROM typed t GROUP BY topic
),
s AS (SELECT CASE WHEN target = 'player_count_events' THEN 'steam.player_count' ELSE 'twitch.viewer_count' END AS topic,
             count(*) AS stored FROM stored GROUP BY 1)
SELECT r.topic, r.read, r.quarantined, coalesce(s.stored, 0) AS stored, r.read - r.quarantined - coalesce(s.stored, 0) AS duplicates
FROM r LEFT JOIN s USING (topic)
