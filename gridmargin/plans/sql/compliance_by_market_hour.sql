SELECT zone AS bidding_zone, isodow(clock)::INT AS iso_weekday, hour(clock)::INT AS local_hour,
       count(*) AS n_mtus, count(*) FILTER (score >= 0.7) AS n_compliant_mtus,
       100 * n_compliant_mtus / n_mtus AS pct_compliant, min(score) AS min_score
FROM (SELECT *, timezone('Europe/Copenhagen', timezone('UTC', t)) AS clock FROM scores)
GROUP BY 1, 2, 3
