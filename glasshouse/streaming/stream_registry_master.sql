-- uses: registry_master_upsert
SELECT gln, row_id, company_name, city_name, status, first_change, last_change, rows_seen
FROM registry_master_upsert JOIN (
    SELECT gln, min(change_date_time) AS first_change, max(change_date_time) AS last_change, count(*) AS rows_seen
    FROM usable_registry_rows GROUP BY gln
) USING (gln)
