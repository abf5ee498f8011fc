WITH judged AS (
    SELECT *, (SELECT min(min_ratio) FROM zone_targets
               WHERE bidding_zone = zone AND isfinite(min_ratio)
                 AND (timezone('UTC', valid_from) <= t) IS NOT FALSE
                 AND (t < timezone('UTC', valid_to)) IS NOT FALSE) AS target
    FROM scores)
SELECT zone AS bidding_zone, date_trunc('month', t)::DATE AS month_start, count(*) AS n_mtus,
       count(target) AS n_with_target,
       count(*) FILTER (score >= coalesce(target, 0.7)) AS n_meeting_target,
       count(*) FILTER (score >= 0.7) AS n_meeting_70,
       100 * n_meeting_target / n_mtus AS pct_meeting_target
FROM judged GROUP BY 1, 2
