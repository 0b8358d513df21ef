-- uses: registry_master_upsert
SELECT site.gln, site.organisation,
       CASE WHEN trim(coalesce(site.organisation, ''), $white_space) = '' THEN 'missing'
            WHEN owner.gln IS NULL THEN 'unknown'
            WHEN owner.feed <> 'company' THEN 'not_a_company'
            WHEN owner.status = 'expired' THEN 'expired' END AS problem,
       owner.company_name AS owner_name
FROM registry_master_upsert site LEFT JOIN registry_master_upsert owner ON owner.gln = site.organisation
WHERE site.feed = 'location' AND site.status = 'active' AND problem IS NOT NULL
