-- One row per delivered cell, nulls included.
SELECT * FROM registry_rows
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (row_id, delivery_id, source_row, feed, delivered_at))))
