WITH expected(component, window_hours) AS (
    VALUES ('steam_producer', 24), ('kafka_to_postgres', 24), ('steam_prices', 26), ('snowpark_promotion', 26)
),
starts AS (
    SELECT run_id, min(component) AS component, min(event_at) FILTER (WHERE status = 'started') AS started_at
    FROM run_events GROUP BY run_id
)
SELECT e.component, e.window_hours,
       (SELECT max(s.started_at) FROM starts s WHERE s.component = e.component
          AND s.started_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00') AS last_start
FROM expected e
WHERE NOT EXISTS (
    SELECT 1 FROM starts s WHERE s.component = e.component
      AND s.started_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' - e.window_hours * INTERVAL 1 HOUR
      AND s.started_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00')
