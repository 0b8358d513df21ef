-- uses: timed_entries
SELECT persoon, date_trunc('week', datum)::DATE AS week_start, count(*) AS entries,
       coalesce(sum(micros), 0) / 3.6e9 AS hours,
       coalesce(sum(micros) FILTER (is_sick), 0) / 3.6e9 AS sick_hours,
       coalesce(sum(micros) FILTER (is_overtime), 0) / 3.6e9 AS overtime_hours,
       count(*) FILTER (booked_at::DATE - datum > 14) AS late_entries
FROM timed_entries WHERE persoon IS NOT NULL AND datum IS NOT NULL GROUP BY ALL
