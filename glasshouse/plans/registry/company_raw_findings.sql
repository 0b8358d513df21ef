-- uses: registry_cells
WITH cells AS (SELECT row_id, field, delivery_id, cell AS value FROM registry_cells WHERE feed = 'company')
SELECT row_id, field, 'delimiter' AS rule, delivery_id, value FROM cells WHERE contains(value, ';')
UNION ALL
SELECT row_id, field, 'required', delivery_id, value FROM cells
WHERE value IS NULL AND field IN ('street_name', 'street_number', 'postal_identification_code', 'city_name')
  AND row_id IN (SELECT row_id FROM registry_rows WHERE gln_company_address_code IS NOT NULL)
UNION ALL
SELECT row_id, field, 'kvk', delivery_id, value FROM cells
WHERE field = 'chamber_registration_number' AND NOT regexp_full_match(trim(value, $white_space), '\p{Nd}{8}')
