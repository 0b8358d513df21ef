-- uses: priced_subscriptions
SELECT coalesce(strftime(startdatum, '%Y-%m'), 'NaT') AS month,
       if(customer_type IN ('kweker', 'handelaar', 'softwareleverancier'), customer_type, 'overig') AS relation,
       count(*) AS contracts, coalesce(sum(money), 0)::DECIMAL(18, 2) AS revenue
FROM priced_subscriptions GROUP BY ALL
