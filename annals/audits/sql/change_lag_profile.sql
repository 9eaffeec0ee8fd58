-- Each kind of change to grants, by the narrowest lookback window that would have caught it. DuckDB SQL.
WITH versions AS (
    SELECT
        *,
        CASE
            WHEN row_number() OVER life = 1 THEN 'insert'
            WHEN lag(valid_to) OVER life < valid_from THEN 'reinsert'
            ELSE 'update'
        END AS opening,
        lead(valid_from) OVER life AS next_start,
        make_timestamp(epoch_us(valid_from))::DATE AS opened_on,
        make_timestamp(epoch_us(valid_to))::DATE AS closed_on
    FROM (SELECT DISTINCT * FROM grant_history)
    WINDOW life AS (PARTITION BY natural_key ORDER BY valid_from, payload)
),
events AS (
    SELECT opening AS change_type, opened_on - reg_date AS lag_days
    FROM versions
    WHERE opening <> 'insert' OR opened_on > (SELECT min(opened_on) FROM versions)
    UNION ALL
    SELECT 'delete', closed_on - reg_date
    FROM versions
    WHERE valid_to IS NOT NULL AND (next_start IS NULL OR next_start > valid_to)
)
SELECT
    change_type,
    CASE
        WHEN lag_days <= 1 THEN 'daily'
        WHEN lag_days <= 7 THEN 'weekly'
        WHEN lag_days <= 30 THEN 'monthly'
        WHEN lag_days <= 365 THEN 'annual'
        WHEN lag_days > 365 THEN 'backfill'
        ELSE 'unknown'
    END AS narrowest_window,
    count(*) AS changes,
    avg(lag_days) AS mean_lag_days,
    count(*) / sum(count(*)) OVER (PARTITION BY change_type) AS type_share
FROM events
GROUP BY change_type, narrowest_window
