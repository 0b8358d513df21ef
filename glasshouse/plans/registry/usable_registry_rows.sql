-- The rows with a proper GLN and change time, numbered per GLN in version order.
SELECT *, gln_company_address_code AS gln,
       row_number() OVER (PARTITION BY gln_company_address_code ORDER BY change_date_time, delivered_at, row_id)
           AS place
FROM registry_rows
WHERE regexp_full_match(gln_company_address_code, '[0-9]{13}') AND regexp_full_match(change_date_time, '[0-9]{12}')
