-- The days on which a table missed the pass due, and the next success that covers it. DuckDB SQL.
WITH events AS (
    SELECT *, make_timestamp(epoch_us(occurred_at))::DATE AS event_day FROM sync_runs
),
days AS (
    SELECT unnest(generate_series(min(event_day) + 1, max(event_day), INTERVAL 1 DAY))::DATE AS due_day FROM events
),
dues AS (
    SELECT
        table_name,
        due_day,
        CASE
            WHEN table_name NOT IN (
                'concesiones_busqueda', 'ayudasestado_busqueda', 'minimis_busqueda',
                'partidospoliticos_busqueda', 'convocatorias_busqueda', 'convocatorias'
            ) THEN 'full'
            WHEN strftime(due_day, '%m-%d') IN ('01-01', '05-01', '09-01') THEN 'annual'
            WHEN isodow(due_day) = 1 THEN 'monthly'
            ELSE 'weekly'
        END AS due_type
    FROM (SELECT DISTINCT table_name FROM events), days
)
SELECT d.table_name, due_day, due_type, min(occurred_at) AS next_success_at
FROM dues AS d
LEFT JOIN events AS e
    ON e.table_name = d.table_name AND event = 'success' AND event_day >= due_day AND (
        run_type = due_type
        OR (due_type = 'weekly' AND run_type IN ('monthly', 'annual'))
        OR (due_type = 'monthly' AND run_type = 'annual')
    )
GROUP BY d.table_name, due_day, due_type
HAVING min(event_day) IS DISTINCT FROM due_day
