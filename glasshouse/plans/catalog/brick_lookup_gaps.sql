-- uses: named_products, catalog_classify_products
SELECT group_code, genus, count(*) AS product_count, count(*) FILTER (matched_rule = 8) AS fallback_count,
       min(product_id) FILTER (matched_rule = 8) AS first_product_id
FROM named_products JOIN catalog_classify_products USING (product_id)
GROUP BY group_code, genus HAVING fallback_count > 0
