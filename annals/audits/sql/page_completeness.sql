-- Whether each paged request was read in full. DuckDB SQL.
WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY extract_id, request_id) AS attempts,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN json_array_length(body) END AS elements
    FROM aid_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY extract_id, request_id, page_no)
),
expecting AS (
    SELECT *, coalesce(max(total_pages) OVER (PARTITION BY extract_id, request_id), 0) AS expected_pages FROM counted
)
SELECT
    extract_id,
    request_id,
    attempts,
    expected_pages,
    greatest(expected_pages, 0) - count(*) FILTER (page_no >= 0 AND page_no < expected_pages) AS missing_pages,
    count(*) FILTER (elements IS NULL) AS unreadable_pages,
    coalesce(sum(elements), 0)::BIGINT AS records,
    missing_pages + unreadable_pages = 0 AS is_complete
FROM expecting
GROUP BY extract_id, request_id, attempts, expected_pages
