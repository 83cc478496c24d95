, feeds AS (
    SELECT 'frequentation' AS feed, collected_at FROM stored WHERE target = 'player_count_events'
    UNION ALL SELECT 'tarification', collected_at FROM snapshots
),
names(feed) AS (VALUES ('frequentation'), ('tarification')),
agg AS (
    SELECT n.feed, max(f.collected_at) AS last_sample,
           count(f.collected_at) FILTER (WHERE f.collected_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOURS) AS events_24h
    FROM names n LEFT JOIN feeds f ON f.feed = n.feed AND f.collected_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
    GROUP BY n.feed
)
SELECT feed, last_sample,
       CAST(round((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(last_sample))::DECIMAL(38, 6) / 60000000, 1) AS DECIMAL(12, 1)) AS age_minutes,
       events_24h
FROM agg
