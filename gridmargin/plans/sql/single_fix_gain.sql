SELECT zone AS bidding_zone, cnec_name, count(*) AS n_failing_mtus,
       count(*) FILTER (n_names = 1) AS n_sole_failing_mtus,
       100 * n_compliant / n_mtus AS pct_compliant_now,
       100 * (n_compliant + n_sole_failing_mtus) / n_mtus AS pct_compliant_if_fixed
FROM (SELECT *, count(*) OVER (PARTITION BY zone, t) AS n_names FROM failures)
JOIN (SELECT zone, count(*) AS n_mtus, count(*) FILTER (score >= 0.7) AS n_compliant
      FROM scores GROUP BY zone) USING (zone)
GROUP BY zone, cnec_name, n_compliant, n_mtus
