-- The grant table as it stood at the start of October 2024. DuckDB SQL.
SELECT DISTINCT ON (natural_key) natural_key, row_hash, valid_from, valid_to, reg_date, payload
FROM grant_history
WHERE valid_from <= TIMESTAMPTZ '2024-10-01 00:00:00+00'
    AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-10-01 00:00:00+00')
ORDER BY natural_key, valid_from DESC, payload DESC
