SELECT zone AS bidding_zone, t AS date_time_utc, n_members, coalesce(n_priced, 0) AS n_priced,
       CASE WHEN spread IS NULL THEN 'incomplete' WHEN spread = 0 THEN 'converged' ELSE 'split' END
           AS status,
       spread
FROM current_prices
JOIN (SELECT DISTINCT assessed_zone AS zone, n_members FROM members) USING (zone)
LEFT JOIN current_spreads USING (zone, t)
