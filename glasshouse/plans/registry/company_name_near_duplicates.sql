-- uses: registry_master_upsert
WITH names AS (
    SELECT gln, regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g') AS name
    FROM registry_master_upsert WHERE feed = 'company'
), pieces AS (
    SELECT *, count(*) OVER (PARTITION BY gln) AS size
    FROM (SELECT DISTINCT gln, substr(name, unnest(range(1, length(name) - 1)), 3) AS piece FROM names)
)
SELECT a.gln AS gln_a, b.gln AS gln_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.gln < b.gln
GROUP BY a.gln, b.gln, a.size, b.size
HAVING similarity >= 0.8
