-- The grant history without copies of current rows. DuckDB SQL.
SELECT DISTINCT * FROM grant_history WHERE is_current
UNION ALL
SELECT * FROM grant_history WHERE NOT is_current
