SELECT zone AS bidding_zone, t AS date_time_utc, n_members, price FROM converged
