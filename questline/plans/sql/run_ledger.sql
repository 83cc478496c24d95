WITH ends AS (
    SELECT * FROM run_events WHERE status IN ('success', 'failed')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1
),
runs AS (
    SELECT run_id, min(component) AS component,
           min(event_at) FILTER (WHERE status = 'started') AS started_at
    FROM run_events GROUP BY run_id
)
SELECT r.run_id, r.component, coalesce(e.status, 'started') AS status, r.started_at,
       e.event_at AS ended_at, e.records_in, e.records_written, left(e.error_message, 2000) AS error_message
FROM runs r LEFT JOIN ends e USING (run_id)
