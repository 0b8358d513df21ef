-- The records on the pages that count, as JSON.
WITH last_answers AS (
    SELECT * FROM fetched_pages WHERE site = 'api'
    QUALIFY page_id = max(page_id) OVER (PARTITION BY fetch_id, list_name, skip_rows)
), arrays AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.value[*]') AS records FROM last_answers
)
SELECT * FROM (
    SELECT page_id, fetch_id, list_name, coalesce(skip_rows, 0) + generate_subscripts(records, 1) AS record_no,
           unnest(records) AS record
    FROM arrays
) WHERE json_type(record) = 'OBJECT'
