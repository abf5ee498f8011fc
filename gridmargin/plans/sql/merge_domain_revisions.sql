SELECT t AS date_time_utc, zone AS bidding_zone, * EXCLUDE (t, zone) FROM revised
