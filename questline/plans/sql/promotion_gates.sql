, days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)),
ev AS (SELECT (collected_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS events, count(DISTINCT steam_appid) AS titles
       FROM stored WHERE target = 'player_count_events' GROUP BY 1),
fx AS (SELECT day, count(*) AS facts FROM facts GROUP BY 1)
SELECT days.day, coalesce(events, 0) AS events, coalesce(titles, 0) AS titles, coalesce(fx.facts, 0) AS facts,
       coalesce(events, 0) > 0 AS before_ok, coalesce(fx.facts, 0) > 0 AS after_ok
FROM days LEFT JOIN ev USING (day) LEFT JOIN fx USING (day)
