-- uses: registry_cells
WITH formats (field, kind, maximum, for_companies) AS (VALUES
    ('sector_code', 'N', 1, false), ('gln_code_requester', 'N', 13, true), ('fh_registration_nr', 'N', 7, false),
    ('fha_registration_nr', 'N', 7, false), ('auction_registration_nr', 'N', 8, false),
    ('chamber_registration_number', 'N', 8, true), ('coc_branch_number', 'N', 12, true),
    ('phytosanitary_registration_number', 'N', 10, true), ('company_role_code', 'A', 1, true),
    ('company_location_level_code', 'N', 1, true), ('company_name', 'AN', 70, true),
    ('alternative_company_name', 'AN', 70, true), ('street_name', 'AN', 35, true), ('street_number', 'AN', 9, true),
    ('street_number_suffix', 'AN', 6, true), ('postal_identification_code', 'AN', 9, true),
    ('city_name', 'AN', 35, true),
    ('country_name_code', 'AN', 3, true), ('country_prod_code', 'AN', 3, true),
    ('gln_company_address_code_organisation', 'N', 13, true), ('entry_date', 'N', 8, true),
    ('expiry_date', 'N', 8, false),
    ('change_date_time', 'N', 12, true), ('request_date_time', 'N', 12, true)
), checked AS (
    SELECT *, regexp_replace(cell, '\.0$', '') AS value, field || '[row ' || source_row || ']: ' AS place
    FROM registry_cells JOIN formats USING (field)
    WHERE feed = 'location' OR (feed = 'company' AND for_companies)
)
SELECT row_id, field, 'length' AS rule, delivery_id, feed, value,
       place || 'length ' || length(value) || ' > ' || maximum AS message
FROM checked WHERE length(value) > maximum
UNION ALL
SELECT row_id, field, 'type', delivery_id, feed, value,
       place || 'invalid (' || kind || '): ' || chr(39) || value || chr(39)
FROM checked
WHERE (kind = 'N' AND NOT regexp_full_match(value, '\p{Nd}*'))
    OR (kind = 'A' AND NOT regexp_full_match(value, '[A-Za-z]*'))
