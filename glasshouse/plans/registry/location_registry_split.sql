-- uses: registry_field_findings
SELECT row_id, delivery_id, gln_company_address_code, company_name,
       if(count(nullif(street_number, '')) OVER delivery = 0, '0', street_number) AS street_number,
       if(count(nullif(postal_identification_code, '')) OVER delivery = 0, '0', postal_identification_code)
           AS postal_identification_code,
       expiry_date, if(expiry_date IS NULL, 'in', 'uit') AS status,
       (SELECT count(*) FROM registry_field_findings f WHERE f.row_id = r.row_id)::INT AS field_findings
FROM registry_rows r WHERE feed = 'location'
WINDOW delivery AS (PARTITION BY delivery_id)
