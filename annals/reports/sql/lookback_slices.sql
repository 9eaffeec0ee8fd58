-- The current grants that each range would re-verify on 24 April 2025, with their request. DuckDB SQL.
WITH ranges (run_type, first_day) AS (
    VALUES
        ('daily', DATE '2025-04-23'),
        ('weekly', DATE '2025-04-17'),
        ('monthly', DATE '2025-03-25'),
        ('annual', DATE '2024-04-24'),
        ('backfill', DATE '2020-01-01')
),
starts AS (
    SELECT run_type, unnest(generate_series(first_day, DATE '2025-04-23', INTERVAL 7 DAY))::DATE AS chunk_start
    FROM ranges
),
chunks AS (
    SELECT *, least(chunk_start + 7, DATE '2025-04-24') AS chunk_upper_bound FROM starts
)
SELECT DISTINCT run_type, natural_key, reg_date, chunk_start, chunk_upper_bound
FROM grant_history
JOIN chunks ON reg_date >= chunk_start AND reg_date < chunk_upper_bound
WHERE is_current
