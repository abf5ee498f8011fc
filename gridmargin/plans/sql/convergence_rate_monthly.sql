SELECT zone AS bidding_zone, date_trunc('month', t)::DATE AS month_start, count(*) AS n_instants,
       count(spread) AS n_complete, count(*) FILTER (spread = 0) AS n_converged,
       count(*) FILTER (spread < 0.015) AS n_within_cent,
       count(*) FILTER (spread < 1.005) AS n_within_1,
       count(*) FILTER (spread < 10.005) AS n_within_10,
       100 * n_converged / n_instants AS pct_converged, avg(spread) AS mean_spread
FROM first_prices LEFT JOIN spreads USING (zone, t)
WHERE zone IN (SELECT assessed_zone FROM members) GROUP BY 1, 2
