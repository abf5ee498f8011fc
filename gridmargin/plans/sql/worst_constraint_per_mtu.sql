SELECT zone AS bidding_zone, t AS date_time_utc, cnec_name, cnec_name AS worst_cnec, ratio
FROM identified WHERE ratio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone, t ORDER BY ratio, row_id) = 1
