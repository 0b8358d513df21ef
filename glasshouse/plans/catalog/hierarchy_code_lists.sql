SELECT CASE WHEN group_code % 1000000 = 0 THEN 30 WHEN group_code % 10000 = 0 THEN 31 ELSE 32 END AS code_list_id,
       group_code AS code, coalesce(dutch_group_description, '') AS description
FROM product_groups WHERE group_code % 100 = 0
UNION SELECT 33, brick_code, coalesce(brick_description, '') FROM bricks
