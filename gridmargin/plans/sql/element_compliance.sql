WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cne_name, t ORDER BY ratio, row_id) = 1 AS limits
    FROM sound WHERE cne_name IS NOT NULL),
culprits AS (
    SELECT cne_name, cnec_name AS culprit FROM ranked WHERE limits AND ratio < 0.7 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY cne_name ORDER BY count(*) DESC, cnec_name) = 1)
SELECT cne_name, count(DISTINCT cnec_name) AS n_cnecs, count(*) FILTER (limits) AS n_mtus,
       count(*) FILTER (limits AND ratio >= 0.7) AS n_compliant_mtus,
       100 * n_compliant_mtus / n_mtus AS pct_compliant, min(culprit) AS main_failing_cnec
FROM ranked LEFT JOIN culprits USING (cne_name) GROUP BY 1
