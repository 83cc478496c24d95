, copies AS (SELECT target, steam_appid, collected_at, count(*) - 1 AS absorbed FROM valid GROUP BY ALL),
responses AS (
    SELECT a.source, a.identifiant, a.collecte_le, a.reponse_id, coalesce(p.player_count::BIGINT, v.viewer_count) AS archived_count
    FROM archive a LEFT JOIN players_decoded p ON p.reponse_id = a.reponse_id LEFT JOIN audience_decoded v ON v.reponse_id = a.reponse_id
)
SELECT s.target, s.steam_appid, (s.collected_at AT TIME ZONE 'UTC')::DATE AS day, s.collected_at, s.count,
       s.kafka_partition, s.kafka_offset, c.absorbed, r.reponse_id, r.archived_count
FROM stored s JOIN copies c ON c.target = s.target AND c.steam_appid = s.steam_appid AND c.collected_at = s.collected_at
LEFT JOIN responses r ON r.collecte_le = s.collected_at
     AND r.source = CASE WHEN s.target = 'player_count_events' THEN 'steam_player_count' ELSE 'twitch_viewers' END
     AND r.identifiant = CASE WHEN s.target = 'player_count_events' THEN s.steam_appid::VARCHAR ELSE s.twitch_game_id END
WHERE EXISTS (SELECT 1 FROM facts f WHERE f.steam_appid = s.steam_appid AND f.day = (s.collected_at AT TIME ZONE 'UTC')::DATE)
