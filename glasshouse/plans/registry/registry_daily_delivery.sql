-- uses: loaded_days
WITH published AS (
    SELECT row_id, delivery_id, gln_company_address_code AS gln,
           CASE feed WHEN 'company' THEN 'company' WHEN 'location' THEN if(expiry_date IS NULL, 'in', 'uit') END
               AS dataset,
           CASE WHEN feed = 'location' OR expiry_date IS NULL THEN fh_registration_nr END AS registration
    FROM registry_rows
), datasets AS (
    SELECT drive_id, run_date, unnest(['company', 'in', 'uit']) AS dataset,
           unnest([company_item_id, location_item_id, location_item_id]) AS delivery_id
    FROM loaded_days
)
SELECT drive_id, run_date, dataset, delivery_id, count(row_id) AS row_count, count(registration) AS registered_rows,
       count(DISTINCT gln) AS gln_count
FROM datasets LEFT JOIN published USING (dataset, delivery_id)
GROUP BY ALL
