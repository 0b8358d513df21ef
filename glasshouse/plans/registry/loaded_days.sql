-- The complete days whose two newest files have been loaded.
-- uses: registry_latest_files
SELECT * FROM registry_latest_files
WHERE company_item_id IN (SELECT item_id FROM drive_items WHERE content IS NULL)
  AND location_item_id IN (SELECT item_id FROM drive_items WHERE content IS NULL)
