-- uses: priced_subscriptions
WITH used AS (
    SELECT customer_type AS relation, date_trunc('month', startdatum) AS first_day, money
    FROM priced_subscriptions
    WHERE startdatum IS NOT NULL AND customer_type IN ('kweker', 'handelaar', 'softwareleverancier')
), calendar AS (
    SELECT first_day, unnest(['kweker', 'handelaar', 'softwareleverancier']) AS relation
    FROM (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day FROM used)
), months AS (
    SELECT relation, strftime(first_day, '%Y-%m') AS month, count(used.relation) AS new_contracts,
           coalesce(sum(money), 0)::DECIMAL(18, 2) AS new_revenue
    FROM calendar LEFT JOIN used USING (relation, first_day)
    GROUP BY ALL
)
SELECT *, (sum(new_revenue) OVER in_order)::DECIMAL(18, 2) AS cumulative_revenue,
       lag(new_revenue, 12) OVER in_order AS year_earlier_revenue
FROM months WINDOW in_order AS (PARTITION BY relation ORDER BY month)
