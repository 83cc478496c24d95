-- Run ledger folded from the run events.
run_ends AS (
    SELECT * FROM run_events WHERE status IN ('success', 'failed')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1
),
run_heads AS (
    SELECT run_id, min(component) AS component, min(event_at) FILTER (WHERE status = 'started') AS started_at
    FROM run_events GROUP BY run_id
),
ledger AS (
    SELECT h.run_id, h.component, coalesce(e.status, 'started') AS status, h.started_at, e.event_at AS ended_at
    FROM run_heads h LEFT JOIN run_ends e USING (run_id)
)
