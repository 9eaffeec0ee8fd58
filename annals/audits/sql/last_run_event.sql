-- The newest event of each table's newest run. DuckDB SQL.
SELECT DISTINCT ON (table_name)
    table_name, run_id, run_type, event, occurred_at,
    rows_fetched, rows_inserted, rows_soft_deleted, rows_skipped, error
FROM sync_runs
ORDER BY table_name, run_id DESC, occurred_at DESC, event = 'started', event DESC
