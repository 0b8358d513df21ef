-- uses: usable_registry_rows
SELECT subscription_id,
       CASE WHEN trim(coalesce(relatie_gln, ''), $white_space) = '' THEN 'no_gln'
            WHEN relatie_gln NOT IN (SELECT gln FROM usable_registry_rows) THEN 'unknown'
            WHEN startdatum IS NULL THEN 'no_start'
            WHEN row_id IS NULL THEN 'not_yet_known'
            WHEN expiry_date IS NOT NULL THEN 'expired'
            ELSE 'active' END AS outcome,
       row_id, company_name
FROM subscriptions
LEFT JOIN usable_registry_rows ON gln = relatie_gln AND change_date_time <= strftime(startdatum, '%Y%m%d') || '2359'
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY place DESC) = 1
