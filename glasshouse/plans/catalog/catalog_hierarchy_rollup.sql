-- uses: catalog_classify_products
WITH placed AS (
    SELECT product_id, level, group_code - (group_code % unit + unit) % unit AS code
    FROM products, (VALUES ('segment', 1000000), ('family', 10000), ('class', 100)) levels (level, unit)
    WHERE group_code IS NOT NULL
    UNION ALL SELECT product_id, 'total', 0 FROM products
)
SELECT level, code,
       (SELECT min(dutch_group_description) FROM product_groups
        WHERE group_code = code AND level <> 'total' AND trim(dutch_group_description, $white_space) <> '')
            AS description,
       count(*) AS product_count, count(DISTINCT brick_code) AS brick_count,
       count(*) FILTER (matched_rule = 8) AS fallback_count
FROM placed JOIN catalog_classify_products USING (product_id)
GROUP BY level, code
