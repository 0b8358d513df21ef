-- uses: registry_cells
WITH numbers AS (
    SELECT field, cell AS value, count(*) AS row_count, min(row_id) AS first_row_id
    FROM registry_cells WHERE starts_with(field, 'gln_') AND cell <> '' GROUP BY ALL
), weighed AS (
    SELECT *, CASE WHEN regexp_full_match(value, '[0-9]{13}') THEN
        (10 - list_sum([(ascii(value[place]) - 48) * if(place % 2 = 1, 1, 3) FOR place IN range(1, 13)]) % 10) % 10
    END::INT AS expected_digit
    FROM numbers
)
SELECT field, value, if(expected_digit IS NULL, 'format', 'check_digit') AS problem, expected_digit, row_count,
       first_row_id
FROM weighed WHERE expected_digit::VARCHAR IS DISTINCT FROM value[13]
