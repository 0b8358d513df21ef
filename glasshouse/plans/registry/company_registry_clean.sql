-- uses: company_raw_findings, company_duplicate_registrations, registry_field_findings
SELECT row_id, delivery_id, gln_company_address_code, company_name, '1' AS sector_code,
       CASE WHEN r.expiry_date IS NULL THEN fh_registration_nr END AS fh_registration_nr, NULL::VARCHAR AS expiry_date,
       (SELECT count(*) FROM company_raw_findings f WHERE f.row_id = r.row_id)::INT AS raw_findings,
       row_id IN (SELECT row_id FROM company_duplicate_registrations) AS is_duplicate,
       (SELECT count(*) FROM registry_field_findings f WHERE f.row_id = r.row_id)::INT AS field_findings
FROM registry_rows r WHERE feed = 'company'
