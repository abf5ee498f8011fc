SELECT row_id, zone AS bidding_zone, t AS date_time_utc, cnec_name, ratio
FROM scoped ANTI JOIN converged USING (zone, t) WHERE non_redundant
