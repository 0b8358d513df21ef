WITH answers AS (
    SELECT *, count(*) OVER request - 1 AS earlier_answers,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.value') AS value
    FROM fetched_pages WHERE site = 'api' AND skip_rows IS NOT NULL AND page_size IS NOT NULL
    WINDOW request AS (PARTITION BY fetch_id, list_name, skip_rows)
    QUALIFY page_id = max(page_id) OVER request
), chained AS (
    SELECT *, CASE WHEN json_type(value) = 'ARRAY' THEN json_array_length(value)::BIGINT END AS held,
           lag(skip_rows::BIGINT + page_size, 1, 0) OVER in_order AS expected_start,
           lead(page_id) OVER in_order IS NULL AS is_last
    FROM answers
    WINDOW in_order AS (PARTITION BY fetch_id, list_name ORDER BY skip_rows)
), expected AS (
    SELECT DISTINCT fetch_id, unnest([
        'Application', 'Cultivar', 'FeatureGroup', 'FeatureType', 'FeatureValue', 'Genus', 'Language', 'Name',
        'NameType',
        'Plant', 'Product', 'ProductFeature', 'ProductGroup', 'RegulationType', 'RegulatoryFeatureType', 'Species'
    ]) AS list_name
    FROM fetched_pages WHERE site = 'api'
)
SELECT fetch_id, list_name, count(page_id) AS pages, coalesce(sum(earlier_answers), 0)::BIGINT AS refetched,
       count(page_id) - count(held) AS failed, coalesce(sum(held), 0)::BIGINT AS records,
       bool_and(coalesce(skip_rows = expected_start AND if(is_last, held < page_size, held = page_size), false))
           AS complete
FROM expected LEFT JOIN chained USING (fetch_id, list_name)
GROUP BY fetch_id, list_name
