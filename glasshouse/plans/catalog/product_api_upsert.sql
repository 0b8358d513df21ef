-- uses: api_records
WITH fetched AS (
    SELECT try_cast(record ->> 'product_id' AS BIGINT) AS product_id,
           try_cast(record ->> '$.group.code' AS BIGINT) AS group_code,
           record ->> '$.plant.registration_number' AS plant_registration_number,
           record ->> 'combined_product' AS combined_product, record ->> 'entry_date' AS entry_date,
           record ->> 'expiry_date' AS expiry_date, record ->> 'change_date_time' AS change_date_time, page_id,
           record_no
    FROM api_records WHERE list_name = 'Product'
), winners AS (
    SELECT * EXCLUDE (page_id, record_no) FROM fetched
    WHERE product_id IS NOT NULL AND regexp_full_match(change_date_time, '[0-9]{12}')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_date_time DESC, page_id DESC, record_no DESC) = 1
), applied AS (
    SELECT product_id, if(p.product_id IS NULL, 'inserted', 'updated') AS action, w.* EXCLUDE (product_id)
    FROM winners w LEFT JOIN products p USING (product_id)
    WHERE p.change_date_time IS NULL OR p.change_date_time < w.change_date_time
)
SELECT * FROM applied
UNION ALL BY NAME SELECT *, 'kept' AS action FROM products ANTI JOIN applied USING (product_id)
