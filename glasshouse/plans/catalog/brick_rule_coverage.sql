-- uses: brick_rule_candidates, catalog_classify_products
WITH reach AS (
    SELECT rule, product_id, bool_or(chosen) AS wins, count(*) AS codes, bool_or(c.brick_code = w.brick_code) AS agrees
    FROM brick_rule_candidates c JOIN catalog_classify_products w USING (product_id)
    GROUP BY ALL
)
SELECT rule::INT AS rule, count(product_id) AS reached, count(*) FILTER (wins) AS won,
       count(*) FILTER (wins AND codes > 1) AS ambiguous, count(*) FILTER (NOT agrees) AS overruled,
       count(*) FILTER (wins) / greatest((SELECT count(*) FROM products), 1) AS won_share
FROM range(1, 9) rules (rule) LEFT JOIN reach USING (rule)
GROUP BY rule
