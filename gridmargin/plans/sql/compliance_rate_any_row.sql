SELECT bidding_zone_from AS bidding_zone, count(DISTINCT t) AS n_mtus,
       count(DISTINCT t) FILTER (ratio >= 0.7) AS n_compliant_mtus,
       100 * n_compliant_mtus / n_mtus AS pct_compliant
FROM scoped WHERE t IS NOT NULL AND zone IS NOT NULL AND ratio IS NOT NULL GROUP BY 1
