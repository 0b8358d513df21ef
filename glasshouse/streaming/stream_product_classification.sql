-- uses: catalog_classify_products
SELECT brick_code, matched_rule, count(*) AS product_count, min(product_id) AS first_product_id,
       max(product_id) AS last_product_id
FROM catalog_classify_products GROUP BY ALL
