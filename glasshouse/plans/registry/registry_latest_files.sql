-- uses: dated_registry_files
SELECT drive_id, run_date,
       last(item_id ORDER BY modified_at, item_id) FILTER (feed = 'company') AS company_item_id,
       last(item_id ORDER BY modified_at, item_id) FILTER (feed = 'location') AS location_item_id,
       (count(*) FILTER (feed = 'company'))::INT AS company_files,
       (count(*) FILTER (feed = 'location'))::INT AS location_files,
       count(DISTINCT feed) = 2 AS complete
FROM dated_registry_files GROUP BY drive_id, run_date
