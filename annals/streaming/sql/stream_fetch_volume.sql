-- Records, bytes and malformed answers per extract and five minutes. DuckDB SQL.
SELECT
    extract_id,
    to_timestamp(epoch_us(fetched_at) // 300000000 * 300) AS window_start,
    count(*) AS records,
    sum(strlen(payload))::BIGINT AS payload_bytes,
    count(*) FILTER (json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'OBJECT') AS malformed,
    max(date_from) AS reached_date
FROM (SELECT DISTINCT * FROM grant_records)
GROUP BY extract_id, window_start
