-- uses: registry_master_upsert
WITH named AS (
    SELECT *, gln_company_address_code_organisation AS organisation, gln_company_address_code AS member
    FROM registry_rows WHERE trim(gln_company_address_code_organisation, $white_space) <> ''
), towns AS (
    SELECT organisation, array_to_string(list(city_name ORDER BY mentions DESC, city_name)[:3], '|') AS top_cities
    FROM (SELECT organisation, city_name, count(*) AS mentions FROM named WHERE trim(city_name, $white_space) <> ''
          GROUP BY ALL)
    GROUP BY organisation
)
SELECT named.organisation, master.company_name AS organisation_name, count(*) AS row_count,
       count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT member) FILTER (regexp_full_match(member, '[0-9]{13}') AND member <> named.organisation)
           AS members,
       coalesce(towns.top_cities, '') AS top_cities, max(delivered_at) AS last_delivered_at
FROM named LEFT JOIN towns USING (organisation)
LEFT JOIN registry_master_upsert master ON master.gln = named.organisation
GROUP BY ALL
