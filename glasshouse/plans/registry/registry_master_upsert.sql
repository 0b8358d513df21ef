-- uses: usable_registry_rows
SELECT gln, row_id, feed, company_name, chamber_registration_number, phytosanitary_registration_number, street_name,
       street_number, postal_identification_code, city_name, country_name_code,
       gln_company_address_code_organisation AS organisation, entry_date, expiry_date, change_date_time,
       if(expiry_date IS NULL, 'active', 'expired') AS status
FROM usable_registry_rows
QUALIFY place = max(place) OVER (PARTITION BY gln)
