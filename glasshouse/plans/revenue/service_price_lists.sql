SELECT subscription_id, naam_dienst, netto_prijs, count(*) OVER (PARTITION BY naam_dienst) AS service_rows
FROM subscriptions WHERE naam_dienst IS NOT NULL
QUALIFY service_rows >= 15 AND isfinite(netto_prijs)
