-- uses: timed_entries
SELECT entry_id, micros / 3.6e9 AS hours, is_sick, is_leave, is_overtime FROM timed_entries
