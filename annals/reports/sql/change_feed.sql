-- The insert, update, delete and reinsert events behind the grant history. DuckDB SQL.
WITH versions AS (
    SELECT
        *,
        (row_number() OVER life)::INT AS version_no,
        lag(valid_to) OVER life AS previous_end,
        lead(valid_from) OVER life AS next_start
    FROM (SELECT DISTINCT * FROM grant_history)
    WINDOW life AS (PARTITION BY natural_key ORDER BY valid_from, payload)
)
SELECT
    natural_key,
    version_no,
    CASE WHEN version_no = 1 THEN 'insert' WHEN previous_end < valid_from THEN 'reinsert' ELSE 'update' END
        AS change_type,
    valid_from AS changed_at,
    row_hash
FROM versions
UNION ALL
SELECT natural_key, version_no, 'delete', valid_to, row_hash
FROM versions
WHERE valid_to IS NOT NULL AND (next_start IS NULL OR next_start > valid_to)
