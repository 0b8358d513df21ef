-- uses: dated_registry_files
WITH resent AS (
    SELECT item_id AS old_item_id, feed,
           first(item_id) OVER (PARTITION BY drive_id, run_date, feed ORDER BY modified_at DESC, item_id DESC)
               AS new_item_id
    FROM dated_registry_files
    QUALIFY old_item_id <> new_item_id
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, feed, cells) AS copy FROM (
        SELECT delivery_id, feed,
               to_json([*COLUMNS(* EXCLUDE (row_id, delivery_id, source_row, feed, delivered_at))])::VARCHAR AS cells
        FROM registry_rows
    )
), sides AS (
    SELECT old_item_id, feed, cells, copy, 1 AS side FROM resent JOIN numbered USING (feed)
    WHERE delivery_id = old_item_id
    UNION ALL
    SELECT old_item_id, feed, cells, copy, 2 FROM resent JOIN numbered USING (feed) WHERE delivery_id = new_item_id
)
SELECT old_item_id, feed, new_item_id, count(*) FILTER (seen = 3) AS kept_rows,
       count(*) FILTER (seen = 1) AS removed_rows,
       count(*) FILTER (seen = 2) AS added_rows
FROM resent
LEFT JOIN (SELECT old_item_id, feed, cells, copy, sum(side) AS seen FROM sides GROUP BY ALL) USING (old_item_id, feed)
GROUP BY ALL
