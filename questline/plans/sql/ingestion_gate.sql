, w AS (SELECT TIMESTAMPTZ '2026-03-30 12:00:00+00' AS as_of),
g AS (
    SELECT
      (SELECT count(*) FROM stored, w WHERE target = 'player_count_events' AND ingested_at >= as_of - INTERVAL 10 MINUTES AND ingested_at <= as_of) AS player_rows,
      (SELECT count(*) FROM stored, w WHERE target = 'viewer_count_events' AND ingested_at >= as_of - INTERVAL 10 MINUTES AND ingested_at <= as_of) AS viewer_rows,
      (SELECT CAST(round((epoch_us(max(w.as_of)) - epoch_us(max(collected_at)))::DECIMAL(38, 6) / 60000000, 1) AS DECIMAL(12, 1))
         FROM stored, w WHERE target = 'player_count_events' AND collected_at <= as_of) AS age_minutes,
      (SELECT count(*) FROM ledger, w WHERE component = 'steam_producer' AND started_at >= as_of - INTERVAL 10 MINUTES AND started_at <= as_of) AS producer_runs,
      (SELECT count(*) FROM ledger, w WHERE component = 'kafka_to_postgres' AND started_at >= as_of - INTERVAL 10 MINUTES AND started_at <= as_of) AS consumer_runs
)
SELECT *, player_rows > 0 AND coalesce(age_minutes <= 90, false) AND producer_runs > 0 AND consumer_runs > 0 AS passed FROM g
