SELECT zone AS bidding_zone,
       CASE WHEN score < 0.2 THEN 0 WHEN score < 0.5 THEN 1 WHEN score < 0.7 THEN 2 ELSE 3 END
           AS band_index,
       count(*) AS n_mtus, count(spread) AS n_priced_mtus,
       count(*) FILTER (spread = 0) AS n_converged_mtus,
       avg(spread) AS mean_spread, max(spread) AS max_spread
FROM scores LEFT JOIN spreads USING (zone, t) GROUP BY 1, 2
