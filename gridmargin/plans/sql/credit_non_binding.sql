SELECT row_id, bidding_zone_from AS bidding_zone, t AS date_time_utc, cnec_name,
       credited AS ratio, coalesce(shadow_price, 0) AS shadow_price
FROM identified
