, d AS (
    SELECT epoch_us(ingested_at) - epoch_us(collected_at) AS us
    FROM stored
    WHERE target = 'player_count_events'
      AND collected_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOURS
      AND collected_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
)
SELECT count(*) AS samples,
       round(sum(us)::DECIMAL(38, 6) / count(*) / 1000000, 2)::DECIMAL(12, 2) AS mean_s,
       round(max(us)::DECIMAL(38, 6) / 1000000, 2)::DECIMAL(12, 2) AS max_s,
       round(quantile_cont(us, 0.95)::DECIMAL(38, 6) / 1000000, 2)::DECIMAL(12, 2) AS p95_s
FROM d
