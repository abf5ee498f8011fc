SELECT *,
       rank() OVER (PARTITION BY method_name ORDER BY n_compliant_mtus / n_mtus DESC) AS zone_rank
FROM (SELECT method_name, zone AS bidding_zone,
             count(*) AS n_mtus, count(*) FILTER (score >= 0.7) AS n_compliant_mtus,
             100 * n_compliant_mtus / n_mtus AS pct_compliant
      FROM method_rows GROUP BY 1, 2)
