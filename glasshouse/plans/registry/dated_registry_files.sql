-- The drive files whose name marks a feed and a real date.
SELECT * FROM (
    SELECT item_id, drive_id, modified_at, content IS NULL AS loaded, feed,
           try_strptime(regexp_extract(lower(name), mark || '([0-9]{8})\.', 1), '%Y%m%d')::DATE AS run_date
    FROM drive_items, (VALUES ('company', 'bedrijfscoderingen_'), ('location', 'locatiecoderingen_')) marks (feed, mark)
    WHERE NOT is_folder
) WHERE year(run_date) > 0
