-- uses: priced_subscriptions, price_histogram
WITH services AS (
    SELECT naam_dienst, count(*) AS contracts, count(price) AS prices
    FROM priced_subscriptions WHERE naam_dienst IS NOT NULL GROUP BY ALL
), entries (section, label, sort_key, value) AS (
    SELECT 'land_counts', coalesce(landcode, 'onbekend'), 0, count(*) FROM subscriptions GROUP BY 2
    UNION ALL SELECT 'dienst_counts', naam_dienst, -contracts, contracts FROM services
    UNION ALL SELECT 'histogram', bin_no::VARCHAR, bin_no, frequency FROM price_histogram
    UNION ALL SELECT 'boxplot', naam_dienst, -contracts, prices FROM services WHERE contracts >= 15
    UNION ALL SELECT 'nieuw_per_maand', coalesce(strftime(startdatum, '%Y-%m'), 'NaT'), 0, count(*) FROM subscriptions
    GROUP BY 2
    UNION ALL SELECT 'totaal_per_relatietype', customer_type, place, coalesce(sum(money), 0) + supplement
    FROM (VALUES ('kweker', 1, 400000), ('handelaar', 2, 0), ('softwareleverancier', 3, 0))
        shown (customer_type, place, supplement)
    LEFT JOIN priced_subscriptions USING (customer_type)
    GROUP BY customer_type, place, supplement
)
SELECT section, label, (row_number() OVER (PARTITION BY section ORDER BY sort_key, label))::INT AS position,
       value::DECIMAL(18, 2) AS value
FROM entries
QUALIFY section <> 'dienst_counts' OR position <= 10
