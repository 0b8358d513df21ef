-- uses: hierarchy_code_lists, color_code_list, catalog_classify_products
WITH records (list_number, cells) AS (
    SELECT code_list_id, [code::VARCHAR, description, '', '', ''] FROM hierarchy_code_lists
    UNION ALL
    SELECT 20, [color_id, color_name, '', '', '', '', '', '', '', entry_date, expiry_date, change_date_time]
    FROM color_code_list
    UNION ALL
    SELECT 39, [product_id::VARCHAR, group_code::VARCHAR, plant_registration_number, combined_product, entry_date,
                expiry_date, change_date_time, brick_code::VARCHAR]
    FROM products JOIN catalog_classify_products USING (product_id)
)
SELECT list_number, 'C' || list_number || '_20250630.txt' AS file_name,
       array_to_string([regexp_replace(coalesce(cell, ''), '([;"\\\r\n])', '\\\1', 'g') FOR cell IN cells], ';') AS line
FROM records
