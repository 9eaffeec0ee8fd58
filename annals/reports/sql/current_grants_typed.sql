-- The newest current version of each grant as typed columns. DuckDB SQL.
-- `->` gives a value's JSON text, in which a string still has its quotes; `->>` gives it without them.
WITH grants AS (
    SELECT DISTINCT ON (natural_key) natural_key, valid_from, try_cast(payload AS JSON) AS r
    FROM grant_history
    WHERE is_current
    ORDER BY natural_key, valid_from DESC, payload DESC
)
SELECT
    natural_key,
    valid_from,
    if((r -> 'id') SIMILAR TO '-?\d+|"\d+"', try_cast(r ->> 'id' AS BIGINT), NULL) AS grant_id,
    if((r -> 'idPersona') SIMILAR TO '-?\d+|"\d+"', try_cast(r ->> 'idPersona' AS BIGINT), NULL) AS person_id,
    if(json_type(r, 'numeroConvocatoria') = 'VARCHAR', r ->> 'numeroConvocatoria', NULL) AS call_code,
    if(json_type(r, 'beneficiario') = 'VARCHAR', r ->> 'beneficiario', NULL) AS beneficiary,
    if(json_type(r, 'instrumento') = 'VARCHAR', r ->> 'instrumento', NULL) AS instrument,
    if(json_type(r, 'nivel1') = 'VARCHAR', r ->> 'nivel1', NULL) AS agency_level,
    CASE
        WHEN (r -> 'importe') SIMILAR TO '-?\d.*|"-?\d+(\.\d+)?"' THEN try_cast(r ->> 'importe' AS DECIMAL(18, 2))
    END AS amount,
    CASE
        WHEN (r -> 'ayudaEquivalente') SIMILAR TO '-?\d.*|"-?\d+(\.\d+)?"'
            THEN try_cast(r ->> 'ayudaEquivalente' AS DECIMAL(18, 2))
    END AS aid_equivalent,
    CASE
        WHEN (r ->> 'fechaConcesion') SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_cast(r ->> 'fechaConcesion' AS DATE)
    END AS award_date,
    if(json_type(r, 'tieneProyecto') = 'BOOLEAN', (r ->> 'tieneProyecto') = 'true', NULL) AS has_project
FROM grants
