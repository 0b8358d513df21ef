-- uses: loaded_days, registry_field_findings
SELECT *, count_company + count_location AS total FROM (
    SELECT drive_id, run_date,
           (SELECT count(*) FROM registry_field_findings WHERE feed = 'company' AND delivery_id = company_item_id)
               AS count_company,
           (SELECT count(*) FROM registry_field_findings WHERE feed = 'location' AND delivery_id = location_item_id)
               AS count_location
    FROM loaded_days
)
