SELECT row_id, delivery_id, fh_registration_nr, count(*) OVER same AS group_size, min(row_id) OVER same AS first_row_id
FROM registry_rows WHERE feed = 'company'
WINDOW same AS (PARTITION BY delivery_id, fh_registration_nr)
QUALIFY group_size > 1
