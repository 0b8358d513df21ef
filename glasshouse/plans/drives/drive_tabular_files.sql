WITH RECURSIVE reached AS (
    SELECT item_id, drive_id, is_folder, 0 AS depth, name AS path FROM drive_items WHERE parent_id IS NULL
    UNION ALL
    SELECT child.item_id, child.drive_id, child.is_folder, depth + 1, path || '/' || child.name
    FROM reached JOIN drive_items child ON child.parent_id = reached.item_id AND child.drive_id = reached.drive_id
    WHERE reached.is_folder
)
SELECT item_id, drive_id, depth, path,
       (row_number() OVER (PARTITION BY drive_id ORDER BY depth, path, item_id))::INT AS position
FROM reached WHERE NOT is_folder AND regexp_matches(lower(path), '\.(csv|xlsx|xls)$')
