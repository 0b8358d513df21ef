-- uses: registry_master_upsert
WITH RECURSIVE tops AS (
    SELECT gln, trim(coalesce(organisation, ''), $white_space) = '' OR organisation = gln AS is_root
    FROM registry_master_upsert
    WHERE is_root OR organisation NOT IN (SELECT gln FROM registry_master_upsert)
), below AS (
    SELECT gln, if(is_root, 'root', 'dangling') AS outcome, gln AS root_gln, 0 AS depth FROM tops
    UNION ALL
    SELECT member.gln, outcome, root_gln, depth + 1
    FROM below JOIN registry_master_upsert member ON member.organisation = below.gln AND member.gln <> below.gln
)
SELECT gln, coalesce(outcome, 'cycle') AS outcome, root_gln, depth FROM registry_master_upsert
LEFT JOIN below USING (gln)
