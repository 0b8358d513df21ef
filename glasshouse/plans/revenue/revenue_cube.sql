-- uses: priced_subscriptions
SELECT grouping(c, r, y)::INT AS rolled_up, coalesce(c, '*') AS country, coalesce(r, '*') AS relation,
       coalesce(y, '*') AS start_year, count(*) AS contracts, count(DISTINCT relatie_gln) AS customers,
       coalesce(sum(money), 0)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT *, coalesce(landcode, 'onbekend') AS c, coalesce(customer_type, 'onbekend') AS r,
           coalesce(strftime(startdatum, '%Y'), 'NaT') AS y
    FROM priced_subscriptions
)
GROUP BY CUBE (c, r, y) HAVING count(*) > 0
