-- Each run's latest event, and whether a later success of the same kind has made up for it. DuckDB SQL.
WITH events AS (
    SELECT DISTINCT * FROM sync_runs WHERE event IN ('started', 'success', 'failed')
),
latest AS (
    SELECT *
    FROM events
    QUALIFY row_number() OVER (
        PARTITION BY table_name, run_id
        ORDER BY occurred_at DESC, event = 'success' DESC, event = 'failed' DESC
    ) = 1
)
SELECT
    l.table_name,
    l.run_id,
    l.run_type,
    CASE l.event WHEN 'started' THEN 'unfinished' ELSE l.event END AS status,
    s.occurred_at AS started_at,
    CASE WHEN l.event <> 'started' THEN l.occurred_at END AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    l.error,
    NOT EXISTS (
        SELECT 1
        FROM latest AS ok
        WHERE ok.event = 'success' AND ok.table_name = l.table_name
            AND ok.run_type = l.run_type AND ok.run_id >= l.run_id
    ) AS needs_rerun
FROM latest AS l
LEFT JOIN events AS s ON s.event = 'started' AND s.table_name = l.table_name AND s.run_id = l.run_id
