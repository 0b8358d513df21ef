-- The subscriptions with their usable price, that price in cents, and their tidied customer type.
SELECT *, CASE WHEN isfinite(netto_prijs) THEN netto_prijs END AS price,
       try_cast(netto_prijs::VARCHAR AS DECIMAL(18, 2)) AS money,
       lower(trim(relatietype, $white_space)) AS customer_type
FROM subscriptions
