-- uses: priced_subscriptions
WITH span AS (
    SELECT coalesce(min(price) - if(min(price) = max(price), 0.5, 0), 0) AS low,
           coalesce(max(price) + if(min(price) = max(price), 0.5, 0), 1) AS high
    FROM priced_subscriptions
), bins AS (
    SELECT bin::INT AS bin_no, low + (bin - 1) * ((high - low) / 30) AS lower_edge,
           if(bin = 30, high, low + bin * ((high - low) / 30)) AS upper_edge
    FROM span, range(1, 31) numbers (bin)
)
SELECT *, (SELECT count(*) FROM priced_subscriptions WHERE price >= lower_edge AND (price < upper_edge OR bin_no = 30))
    AS frequency
FROM bins
