SELECT zone AS bidding_zone, t AS date_time_utc, price, row_id FROM first_prices
