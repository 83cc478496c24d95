WITH ends AS (
    SELECT * FROM run_events WHERE status IN ('success', 'failed')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1
),
runs AS (
    SELECT r.run_id, min(r.component) AS component, min(r.event_at) FILTER (WHERE r.status = 'started') AS started_at
    FROM run_events r GROUP BY r.run_id
),
ledger AS (
    SELECT r.*, coalesce(e.status, 'started') AS status, e.event_at AS ended_at
    FROM runs r LEFT JOIN ends e USING (run_id)
    WHERE r.started_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOURS
      AND r.started_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
)
SELECT component, count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'started') AS unfinished,
       round(100 * (count(*) FILTER (WHERE status = 'success'))::DECIMAL(38, 6) / count(*), 1)::DECIMAL(5, 1) AS success_pct,
       round((sum(epoch_us(ended_at) - epoch_us(started_at)))::DECIMAL(38, 6) / count(ended_at) / 1000000, 2)::DECIMAL(14, 2) AS mean_duration_s,
       max(started_at) AS last_start
FROM ledger GROUP BY component
