-- uses: timed_entries
WITH months AS (
    SELECT date_trunc('month', datum) AS first_day, coalesce(sum(micros), 0) AS total,
           coalesce(sum(micros) FILTER (is_sick), 0) AS sick, count(DISTINCT persoon) FILTER (is_sick) AS sick_persons
    FROM timed_entries WHERE datum IS NOT NULL GROUP BY ALL
)
SELECT strftime(first_day, '%Y-%m') AS month, total / 3.6e9 AS total_hours, sick / 3.6e9 AS sick_hours, sick_persons,
       if(total > 0, round_even(10000 * sick / total, 0) / 100, 0) AS sick_pct,
       if(sum(total) OVER recent > 0, round_even(10000 * sum(sick) OVER recent / sum(total) OVER recent, 0) / 100, 0)
           AS sick_pct_3m,
       CASE WHEN sick_pct < 3 THEN 'groen' WHEN sick_pct < 5 THEN 'oranje' ELSE 'rood' END AS color
FROM months
WINDOW recent AS (ORDER BY first_day RANGE INTERVAL 2 MONTH PRECEDING)
