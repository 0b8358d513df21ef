-- uses: timed_entries
SELECT report_id, taak, round_even(total / 3.6e7, 0) / 100 AS hours,
       (row_number() OVER (PARTITION BY report_id ORDER BY total DESC, taak))::INT AS position
FROM (SELECT report_id, taak, coalesce(sum(micros), 0) AS total FROM timed_entries WHERE taak IS NOT NULL GROUP BY ALL)
