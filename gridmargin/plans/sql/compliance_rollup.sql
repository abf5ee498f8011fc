SELECT grain, date_trunc(grain, t)::DATE AS period_start, grouping(zone) = 1 AS all_zones,
       coalesce(zone, 'ALL') AS bidding_zone,
       count(*) AS n_mtus, count(*) FILTER (score >= 0.7) AS n_compliant_mtus,
       100 * n_compliant_mtus / n_mtus AS pct_compliant, min(score) AS min_score
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM scores)
GROUP BY grain, period_start, ROLLUP (zone)
