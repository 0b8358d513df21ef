-- uses: dated_registry_files
SELECT *, greatest(company_at, location_at) AS ready_at,
       abs(epoch_us(company_at) - epoch_us(location_at)) // 1000000 AS waited_seconds
FROM (
    SELECT drive_id, run_date, min(modified_at) FILTER (feed = 'company') AS company_at,
           min(modified_at) FILTER (feed = 'location') AS location_at
    FROM dated_registry_files GROUP BY drive_id, run_date HAVING count(DISTINCT feed) = 2
)
