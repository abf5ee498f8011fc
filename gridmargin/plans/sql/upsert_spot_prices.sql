SELECT zone AS bidding_zone, t AS date_time_utc, price, updated_at AS update_time_utc, row_id
FROM current_prices
