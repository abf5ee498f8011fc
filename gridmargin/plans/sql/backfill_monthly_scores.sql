SELECT date_trunc('month', t)::DATE AS month_start, zone AS bidding_zone, count(*) AS n_mtus,
       count(*) FILTER (score >= 0.7) AS n_compliant_mtus, min(score) AS min_score,
       min(t) AS first_mtu, max(t) AS last_mtu, sum(n_rows)::BIGINT AS n_source_rows
FROM (SELECT zone, t, min(ratio) AS score, count(*) AS n_rows FROM sound GROUP BY ALL)
GROUP BY 1, 2
