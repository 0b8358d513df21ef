-- uses: timed_entries
SELECT entry_id, min(entry_id) OVER (PARTITION BY persoon, datum, taak, micros) AS first_entry_id, report_id, persoon,
       datum, taak, micros / 3.6e9 AS hours
FROM timed_entries WHERE persoon IS NOT NULL AND datum IS NOT NULL AND taak IS NOT NULL AND micros IS NOT NULL
QUALIFY entry_id > first_entry_id
