-- uses: service_price_lists
WITH prices AS (
    SELECT naam_dienst, (netto_prijs::VARCHAR::DECIMAL(18, 2) * 100)::DOUBLE AS cents FROM service_price_lists
), marked AS (
    SELECT *, cents BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM prices
    JOIN (SELECT naam_dienst, quantile_cont(cents, [0.25, 0.5, 0.75]) AS q FROM prices GROUP BY ALL) USING (naam_dienst)
)
SELECT naam_dienst, count(*) AS price_count, q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
       min(cents) FILTER (inside) / 100 AS whisker_low, max(cents) FILTER (inside) / 100 AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM marked GROUP BY naam_dienst, q
