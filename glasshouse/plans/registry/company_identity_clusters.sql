-- uses: registry_master_upsert
WITH RECURSIVE companies AS (
    SELECT * FROM registry_master_upsert WHERE feed = 'company'
), numbers AS (
    SELECT gln, chamber_registration_number AS number FROM companies
    WHERE regexp_full_match(number, '[0-9]{8}') AND number <> '00000000'
    UNION ALL
    SELECT gln, phytosanitary_registration_number AS number FROM companies
    WHERE regexp_full_match(number, '[0-9]{10}') AND number <> '0000000000'
), reachable AS (
    SELECT gln, gln AS other FROM companies
    UNION
    SELECT reachable.gln, far.gln FROM reachable JOIN numbers near ON near.gln = other JOIN numbers far USING (number)
)
SELECT gln, min(other) AS cluster_gln, count(*) AS cluster_size FROM reachable GROUP BY gln
