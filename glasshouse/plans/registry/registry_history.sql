-- uses: usable_registry_rows
WITH openers AS (
    SELECT *, count(*) OVER (PARTITION BY gln) AS gln_rows,
           [company_name, street_name, street_number, postal_identification_code, city_name, expiry_date] AS tracked
    FROM usable_registry_rows
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY gln ORDER BY place)
)
SELECT gln, (row_number() OVER in_order)::INT AS version, row_id, change_date_time AS valid_from,
       lead(change_date_time) OVER in_order AS valid_to, company_name, street_name, street_number,
       postal_identification_code, city_name, expiry_date,
       lead(place, 1, gln_rows + 1) OVER in_order - place AS row_count
FROM openers
WINDOW in_order AS (PARTITION BY gln ORDER BY place)
