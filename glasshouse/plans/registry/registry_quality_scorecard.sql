-- uses: registry_field_findings
WITH checked AS (
    SELECT r.feed, strftime(delivered_at, '%Y-%m') AS month, r.delivery_id, row_id,
           count(*) FILTER (rule = 'length') AS too_long, count(*) FILTER (rule = 'type') AS wrong_type
    FROM registry_rows r LEFT JOIN registry_field_findings USING (row_id)
    WHERE r.feed IN ('company', 'location')
    GROUP BY ALL
)
SELECT coalesce(feed, 'all') AS feed, coalesce(month, 'all') AS month, count(DISTINCT delivery_id) AS deliveries,
       count(*) AS row_count, sum(too_long)::BIGINT AS length_findings, sum(wrong_type)::BIGINT AS type_findings,
       count(*) FILTER (too_long + wrong_type > 0) AS flawed_rows,
       count(*) FILTER (too_long + wrong_type = 0) / count(*) AS clean_share
FROM checked GROUP BY ROLLUP (checked.feed, checked.month) HAVING count(*) > 0
