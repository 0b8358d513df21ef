-- uses: timed_entries
WITH in_panels AS (
    SELECT *, 'per_persoon_totaal' AS panel FROM timed_entries
    UNION ALL SELECT *, 'ziekteverzuim' FROM timed_entries WHERE is_sick
    UNION ALL SELECT *, 'verlof' FROM timed_entries WHERE is_leave
    UNION ALL SELECT *, 'overuren' FROM timed_entries WHERE is_overtime
)
SELECT report_id, panel, persoon, total / 3.6e9 AS hours,
       (row_number() OVER (PARTITION BY report_id, panel ORDER BY total DESC, persoon))::INT AS position
FROM (SELECT report_id, panel, persoon, coalesce(sum(micros), 0) AS total FROM in_panels WHERE persoon IS NOT NULL
      GROUP BY ALL)
