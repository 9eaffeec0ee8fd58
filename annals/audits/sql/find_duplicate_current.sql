-- Keys with several current rows. DuckDB SQL.
WITH variants AS (
    SELECT *, count(*) AS copies
    FROM (
        SELECT 'concesiones_busqueda' AS entity, * FROM grant_history
        UNION ALL
        SELECT 'convocatorias', * FROM call_history
    )
    WHERE is_current
    GROUP BY ALL
)
SELECT
    entity,
    natural_key,
    sum(copies)::BIGINT AS current_rows,
    count(*) AS distinct_rows,
    count(DISTINCT row_hash) AS distinct_hashes,
    count(*) = 1 AS is_repairable
FROM variants
GROUP BY entity, natural_key
HAVING sum(copies) > 1
