-- The runs that failed, or that had not succeeded six hours after their start. DuckDB SQL.
WITH events AS (
    SELECT DISTINCT * FROM sync_runs
),
starts AS (
    SELECT table_name, run_id, occurred_at AS started_at, occurred_at + INTERVAL 6 HOUR AS deadline
    FROM events
    WHERE event = 'started'
)
SELECT table_name, run_id, 'failed' AS alert, started_at, occurred_at AS alert_at, error
FROM events
LEFT JOIN starts USING (table_name, run_id)
WHERE event = 'failed'
UNION ALL
SELECT table_name, run_id, 'timed_out', started_at, deadline, NULL
FROM starts AS s
WHERE deadline < (SELECT max(occurred_at) FROM events) AND NOT EXISTS (
    SELECT 1
    FROM events AS e
    WHERE e.table_name = s.table_name AND e.run_id = s.run_id
        AND (e.event = 'failed' OR (e.event = 'success' AND e.occurred_at <= s.deadline))
)
