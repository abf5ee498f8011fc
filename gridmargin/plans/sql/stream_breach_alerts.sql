-- Where all breaches of a key arrive in one micro-batch, the lowest row_id raises the alert.
SELECT zone AS bidding_zone, cnec_name, t AS date_time_utc, row_id, ratio, shadow_price
FROM sound WHERE binds AND ratio < 0.7
QUALIFY row_number() OVER (PARTITION BY zone, cnec_name, t ORDER BY row_id) = 1
