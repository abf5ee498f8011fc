SELECT zone AS bidding_zone, cnec_name, date_trunc('month', t)::DATE AS month_start,
       count(*) AS n_mtus, count(*) FILTER (ratio < 0.7) AS n_failing,
       count(*) FILTER (binds) AS n_binding,
       count(*) FILTER (binds AND ratio < 0.7) AS n_binding_failing,
       count(*) FILTER (non_redundant) AS n_non_redundant,
       min(ratio) AS min_ratio, median(ratio) AS median_ratio
FROM last_sound GROUP BY 1, 2, 3
