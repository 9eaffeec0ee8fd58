-- Each small award with its beneficiary's total over the 1,095 days up to it. DuckDB SQL.
WITH awards AS (
    SELECT DISTINCT ON (id_concesion) *
    FROM minimis_rows
    WHERE id_concesion IS NOT NULL
    ORDER BY id_concesion, record_id DESC
)
SELECT
    a.id_concesion,
    a.id_persona,
    a.fecha_concesion,
    count(*) AS rolling_count,
    sum(coalesce(other.ayuda_equivalente, 0))::DECIMAL(38, 2) AS rolling_aid,
    rolling_aid > 300000 AS over_ceiling
FROM awards AS a
JOIN awards AS other
    ON other.id_persona = a.id_persona AND other.fecha_concesion BETWEEN a.fecha_concesion - 1094 AND a.fecha_concesion
GROUP BY a.id_concesion, a.id_persona, a.fecha_concesion
