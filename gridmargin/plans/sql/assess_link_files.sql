WITH variants AS (
    SELECT *, 'with_mncc' AS variant, ratio_with_mncc AS ratio FROM export_pairs
    UNION ALL SELECT *, 'without_mncc', ratio_without_mncc FROM export_pairs),
shares AS (
    SELECT file_name, variant, zone, t,
           (count(DISTINCT cnec_name) - count(*) FILTER (ratio < 0.7))
               / count(DISTINCT cnec_name) AS score
    FROM variants WHERE is_new AND zone IS NOT NULL AND t IS NOT NULL AND ratio IS NOT NULL
    GROUP BY ALL)
SELECT file_name AS file_path, variant, zone AS bidding_zone,
       count(*) AS n_mtus, count(*) FILTER (score >= 0.7) AS n_compliant_mtus,
       100 * n_compliant_mtus / n_mtus AS pct_compliant
FROM shares GROUP BY 1, 2, 3
