WITH verdicts AS (
    SELECT zone, t, tso, min(ratio) < 0.7 AS is_failing,
           sum(is_failing::INT) OVER (PARTITION BY zone, t) AS n_failing_operators
    FROM sound GROUP BY zone, t, tso)
SELECT zone AS bidding_zone, tso, count(*) AS n_mtus,
       count(*) FILTER (is_failing) AS n_failing_mtus,
       count(*) FILTER (is_failing AND n_failing_operators = 1) AS n_sole_failing_mtus,
       100 * (n_mtus - n_failing_mtus) / n_mtus AS pct_compliant
FROM verdicts GROUP BY 1, 2
