-- uses: priced_subscriptions
SELECT subscription_id, min(subscription_id) OVER same AS first_subscription_id, relatie_gln, naam_dienst,
       money AS surplus_revenue
FROM priced_subscriptions WHERE trim(relatie_gln, $white_space) <> '' AND startdatum IS NOT NULL
WINDOW same AS (PARTITION BY relatie_gln, landcode, naam_dienst, netto_prijs, startdatum, relatietype)
QUALIFY subscription_id > first_subscription_id
