SELECT zone AS bidding_zone, t AS date_time_utc, count(*) AS n_rows, min(ratio) AS score
FROM sound ANTI JOIN converged USING (zone, t) WHERE non_redundant GROUP BY 1, 2
