-- Each table's latest success. DuckDB SQL.
SELECT DISTINCT ON (table_name) table_name, occurred_at AS last_synced_at, run_id AS last_run_id
FROM sync_runs
WHERE event = 'success'
ORDER BY table_name, occurred_at DESC, run_id DESC
