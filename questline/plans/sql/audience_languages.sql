, responses AS (
    SELECT a.reponse_id, m.steam_appid, m.unified_name, a.streams AS entries, a.viewers AS total
    FROM archive a JOIN game_mapping m ON m.twitch_game_id = a.identifiant AND m.is_active
    WHERE a.source = 'twitch_viewers' AND a.motif_rejet IS NULL
),
titles AS (SELECT steam_appid, count(*) AS n, sum(total) AS all_viewers FROM responses GROUP BY steam_appid),
entries AS (
    SELECT steam_appid, unified_name, unnest(json_extract(entries, '$[*]')) AS e FROM responses
),
spoken AS (
    SELECT steam_appid, unified_name, json_extract_string(e, '$.language') AS language, count(*) AS streams,
           sum(coalesce(TRY_CAST(json_extract_string(e, '$.viewer_count') AS BIGINT), 0)) AS viewers
    FROM entries GROUP BY ALL
)
SELECT s.steam_appid, unified_name, language, streams, viewers,
       CAST(round(viewers::DECIMAL(38, 6) / n, 2) AS DECIMAL(18, 2)) AS avg_viewers,
       CASE WHEN all_viewers > 0 THEN CAST(round(100 * viewers::DECIMAL(38, 6) / all_viewers, 1) AS DECIMAL(5, 1)) END AS share_pct
FROM spoken s JOIN titles t USING (steam_appid)
