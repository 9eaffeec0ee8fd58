-- Runs that fetched under half or over twice the median of the 14 runs before. DuckDB SQL.
SELECT
    table_name,
    run_id,
    run_type,
    rows_fetched,
    rows_soft_deleted,
    median(rows_fetched::DOUBLE) OVER earlier AS usual_fetched,
    CASE
        WHEN rows_fetched < usual_fetched / 2 THEN 'low'
        WHEN rows_fetched > usual_fetched * 2 THEN 'high'
    END AS direction
FROM (SELECT DISTINCT * FROM sync_runs WHERE event = 'success' AND rows_fetched IS NOT NULL)
WINDOW earlier AS (PARTITION BY table_name, run_type ORDER BY run_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 3 AND direction IS NOT NULL
