WITH verdicts AS (
    SELECT t, score, unnest(['without_no2', 'with_no2']) AS variant,
           unnest([dk1 = dk2, dk1 = dk2 AND dk1 = no2]) IS TRUE AS excluded
    FROM (SELECT t, min(ratio) AS score FROM home
          WHERE zone = 'DK1' AND non_redundant AND ratio IS NOT NULL GROUP BY t)
    LEFT JOIN home_prices USING (t))
SELECT variant, date_trunc('month', t)::DATE AS month_start,
       count(*) FILTER (excluded) AS n_excluded_mtus, count(*) FILTER (NOT excluded) AS n_mtus,
       count(*) FILTER (NOT excluded AND score >= 0.7) AS n_compliant_mtus,
       100 * n_compliant_mtus / nullif(n_mtus, 0) AS pct_compliant
FROM verdicts GROUP BY 1, 2
