-- The versions that each run opened and closed. DuckDB SQL.
WITH versions AS (
    SELECT 'concesiones_busqueda' AS table_name, * FROM grant_history
    UNION
    SELECT 'convocatorias', * FROM call_history
),
runs AS (
    SELECT DISTINCT table_name, run_id, run_type, occurred_at
    FROM sync_runs
    WHERE event = 'started' AND table_name IN ('concesiones_busqueda', 'convocatorias')
),
stamps AS (
    SELECT table_name, valid_from AS instant, 1 AS opened, 0 AS closed FROM versions
    UNION ALL
    SELECT table_name, valid_to, 0, 1 FROM versions WHERE valid_to IS NOT NULL
),
owned AS (
    SELECT s.table_name, opened, closed, (
        SELECT run_id
        FROM runs AS r
        WHERE r.table_name = s.table_name AND r.occurred_at <= s.instant
        ORDER BY occurred_at DESC, run_id DESC
        LIMIT 1
    ) AS run_id
    FROM stamps AS s
    UNION ALL
    SELECT table_name, 0, 0, run_id FROM runs
),
counted AS (
    SELECT table_name, run_id, sum(opened)::BIGINT AS versions_opened, sum(closed)::BIGINT AS versions_closed
    FROM owned
    GROUP BY table_name, run_id
)
SELECT
    c.table_name,
    c.run_id,
    run_type,
    EXISTS (
        SELECT 1 FROM sync_runs AS e WHERE e.event = 'success' AND e.table_name = c.table_name AND e.run_id = c.run_id
    ) AS has_success,
    versions_opened,
    versions_closed
FROM counted AS c
LEFT JOIN runs USING (table_name, run_id)
