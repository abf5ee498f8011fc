SELECT zone AS bidding_zone, t AS date_time_utc, * EXCLUDE (zone, t) FROM method_scores
