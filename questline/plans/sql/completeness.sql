, e AS (SELECT count(*) FILTER (WHERE is_active) AS expected FROM game_mapping),
     c AS (SELECT count(DISTINCT steam_appid) AS collected FROM stored
           WHERE target = 'player_count_events'
             AND collected_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOURS
             AND collected_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00')
SELECT expected, collected, expected - collected AS missing,
       CASE WHEN expected > 0 THEN round(100 * collected::DECIMAL(38, 6) / expected, 1)::DECIMAL(7, 1) END AS completion_pct
FROM e, c
