-- uses: registry_master_upsert
WITH spans AS (
    SELECT feed, coalesce(nullif(upper(trim(country_name_code, $white_space)), ''), 'onbekend') AS country,
           try_strptime(regexp_extract(entry_date, '^[0-9]{8}$'), '%Y%m%d')::DATE AS entered,
           try_strptime(regexp_extract(expiry_date, '^([0-9]{8})(\.0)?$', 1), '%Y%m%d')::DATE AS expired
    FROM registry_master_upsert
    WHERE year(entered) > 0 AND (expiry_date IS NULL OR expired >= entered)
)
SELECT feed, country, strftime(first_day, '%Y-%m') AS month,
       count(*) FILTER (entered BETWEEN first_day AND last_day(first_day)) AS started,
       count(*) FILTER (expired BETWEEN first_day AND last_day(first_day)) AS ended,
       count(*) FILTER (entered <= last_day(first_day) AND coalesce(expired > last_day(first_day), true)) AS in_force
FROM spans, generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) calendar (first_day)
GROUP BY ALL
