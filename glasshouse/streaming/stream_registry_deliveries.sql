-- uses: registry_field_findings, company_duplicate_registrations
SELECT delivery_id, feed, count(*) AS row_count, count(expiry_date) AS expired_rows,
       (SELECT count(*) FROM registry_field_findings f WHERE f.delivery_id = r.delivery_id AND f.feed = r.feed)
           AS field_findings,
       count(*) FILTER (row_id IN (SELECT row_id FROM company_duplicate_registrations)) AS duplicate_rows,
       feed = 'location' AND count(nullif(postal_identification_code, '')) = 0 AS postcode_defaulted
FROM registry_rows r WHERE feed IN ('company', 'location')
GROUP BY delivery_id, feed
