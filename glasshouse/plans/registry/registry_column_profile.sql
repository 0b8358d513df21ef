-- uses: registry_cells
WITH cells AS (
    SELECT *, trim(cell, $white_space) <> '' AS filled, count(*) OVER (PARTITION BY feed, field, cell) AS frequency
    FROM registry_cells
)
SELECT feed, field, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_cells,
       count(*) FILTER (cell = '') AS empty_cells, count(*) FILTER (cell <> '' AND NOT filled) AS space_cells,
       count(DISTINCT cell) FILTER (filled) AS distinct_values, max(length(cell))::INT AS max_length,
       first(cell ORDER BY frequency DESC, cell) FILTER (filled) AS top_value,
       coalesce(max(frequency) FILTER (filled), 0) AS top_count
FROM cells GROUP BY feed, field
