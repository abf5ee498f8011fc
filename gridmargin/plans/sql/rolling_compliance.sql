SELECT zone AS bidding_zone, t AS date_time_utc, score, count(*) OVER week AS n_mtus,
       count(*) FILTER (score >= 0.7) OVER week AS n_compliant_mtus,
       100 * n_compliant_mtus / n_mtus AS pct_compliant, min(score) OVER week AS min_score
FROM scores
WINDOW week AS (PARTITION BY zone ORDER BY epoch_us(t)
                RANGE BETWEEN 168 * 3600000000 - 1 PRECEDING AND CURRENT ROW)
