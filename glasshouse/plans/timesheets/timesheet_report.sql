-- uses: timed_entries
WITH sums AS (
    SELECT report_id, sum(micros) AS total_hours, sum(micros) FILTER (is_sick) AS sick_hours,
           sum(micros) FILTER (is_leave) AS leave_hours, sum(micros) FILTER (is_overtime) AS overtime_hours,
           sum(micros) FILTER (taak = 'Beheer') AS beheer_hours
    FROM timed_entries GROUP BY report_id
), figures AS (
    SELECT report_id, round_even(coalesce(COLUMNS('_hours'), 0) / 3.6e7, 0) / 100,
           if(sums.total_hours > 0, round_even(10000 * coalesce(sums.sick_hours, 0) / sums.total_hours, 0) / 100, 0)
               AS sick_pct
    FROM sums
)
SELECT *, CASE WHEN beheer_hours < 200 THEN 'groen' WHEN beheer_hours < 300 THEN 'oranje' ELSE 'rood' END AS color,
       CASE WHEN sick_pct < 3 THEN 'groen' WHEN sick_pct < 5 THEN 'oranje' ELSE 'rood' END AS sick_color
FROM figures
