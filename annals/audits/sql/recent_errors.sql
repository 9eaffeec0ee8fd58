-- Each table's rejected records from the newest, with how long their lookup has been failing. DuckDB SQL.
SELECT
    error_id,
    table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY error_id DESC) AS recency_rank,
    run_id,
    run_type,
    context,
    content,
    count(DISTINCT run_id) OVER (PARTITION BY table_name, context) AS failing_runs,
    min(occurred_at) OVER (PARTITION BY table_name, context) AS first_failed_at
FROM sync_errors
LEFT JOIN (
    SELECT DISTINCT table_name, run_id, run_type FROM sync_runs WHERE event = 'started'
) USING (table_name, run_id)
