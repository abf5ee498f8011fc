WITH swept AS (
    SELECT zone, t, pct, min(ratio) AS worst,
           (count(DISTINCT cnec_name) - count(*) FILTER (ratio < pct / 100))
               / count(DISTINCT cnec_name) AS share
    FROM (SELECT zone, t, cnec_name, ratio, unnest(range(0, 101, 5))::INT AS pct FROM sound)
    GROUP BY zone, t, pct)
SELECT zone AS bidding_zone, pct AS threshold_pct, count(*) AS n_mtus,
       count(*) FILTER (worst >= pct / 100) AS n_worst_compliant,
       count(*) FILTER (share >= 0.7) AS n_share_compliant,
       100 * n_worst_compliant / n_mtus AS pct_worst, 100 * n_share_compliant / n_mtus AS pct_share
FROM swept GROUP BY 1, 2
