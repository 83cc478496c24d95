SELECT date_trunc('hour', collected_at AT TIME ZONE 'UTC') AS hour, count(*) AS events
FROM stored
WHERE target = 'player_count_events'
  AND collected_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND collected_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY 1 ORDER BY 1
