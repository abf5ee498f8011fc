WITH lasting AS (
    SELECT *, date_trunc('hour', t) AS hour_start,
           max(t) OVER (PARTITION BY zone, hour_start) > hour_start AS is_divided,
           least(epoch(least(lead(t) OVER (PARTITION BY zone ORDER BY t),
                             hour_start + INTERVAL 1 HOUR) - t) / 3600,
                 if(is_divided, 0.25, 1)) AS duration
    FROM scores)
SELECT zone AS bidding_zone, date_trunc('month', t)::DATE AS month_start,
       count(*) AS n_mtus, count(*) FILTER (score >= 0.7) AS n_compliant_mtus,
       100 * n_compliant_mtus / n_mtus AS pct_compliant,
       sum(duration) AS hours, sum(if(score >= 0.7, duration, 0)) AS compliant_hours,
       100 * compliant_hours / hours AS pct_of_time,
       count(DISTINCT hour_start) - hours AS uncovered_hours
FROM lasting GROUP BY 1, 2
