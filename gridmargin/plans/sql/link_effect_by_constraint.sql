WITH counted AS (
    SELECT * FROM link_pairs
    WHERE isfinite(mncc) AND isfinite(ratio_with_mncc) AND isfinite(ratio_without_mncc)
    QUALIFY row_number() OVER (
        PARTITION BY zone, cnec_name, t ORDER BY row_id DESC, forecast_row_id DESC) = 1)
SELECT zone AS bidding_zone, cnec_name,
       ['import', 'idle', 'export'][sign(forecasted_flow) + 2] AS flow_direction,
       count(*) AS n_mtus,
       count(*) FILTER (ratio_without_mncc < 0.7 AND ratio_with_mncc >= 0.7) AS n_gained,
       count(*) FILTER (ratio_without_mncc >= 0.7 AND ratio_with_mncc < 0.7) AS n_lost,
       avg(abs(mncc)) AS mean_abs_mncc, min(mncc) AS min_mncc, max(mncc) AS max_mncc
FROM counted GROUP BY 1, 2, 3
