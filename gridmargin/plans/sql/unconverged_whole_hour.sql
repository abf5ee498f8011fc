WITH needed AS (
    SELECT zone, t, min(ratio) AS score,
           date_trunc('hour', t) + to_minutes(unnest(if(t < '2025-10-01', [0], [0, 15, 30, 45])))
               AS price_instant
    FROM sound WHERE non_redundant GROUP BY zone, t),
verdicts AS (
    SELECT n.zone, n.t, score, count(*) = count(spread) AS excluded
    FROM needed AS n LEFT JOIN converged AS c ON c.zone = n.zone AND c.t = price_instant
    GROUP BY 1, 2, 3)
SELECT zone AS bidding_zone, count(*) FILTER (excluded) AS n_excluded_mtus,
       count(*) FILTER (NOT excluded) AS n_mtus,
       count(spread) FILTER (NOT excluded) AS n_restored_mtus,
       count(*) FILTER (NOT excluded AND score >= 0.7) AS n_compliant_mtus,
       100 * n_compliant_mtus / nullif(n_mtus, 0) AS pct_compliant
FROM verdicts LEFT JOIN converged USING (zone, t) GROUP BY 1
