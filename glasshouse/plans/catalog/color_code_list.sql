-- uses: api_records
SELECT DISTINCT 20 AS code_list_id, record ->> 'kenmerkwaarde_id' AS color_id, record ->> 'omschrijving' AS color_name,
       record ->> 'entry_date' AS entry_date, record ->> 'expiry_date' AS expiry_date,
       record ->> 'change_date_time' AS change_date_time
FROM api_records feature
WHERE list_name = 'FeatureValue' AND (record ->> 'kenmerktype_id') IN (
    SELECT record ->> 'kenmerktype_id' FROM api_records
    WHERE list_name = 'FeatureType' AND fetch_id = feature.fetch_id
        AND contains(lower(record ->> 'omschrijving'), 'kleur')
)
