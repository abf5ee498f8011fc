WITH counted AS (
    SELECT * FROM link_pairs
    WHERE isfinite(forecasted_flow) AND isfinite(link_ptdf) AND isfinite(ratio_without_mncc)
    QUALIFY row_number() OVER (
        PARTITION BY zone, cnec_name, t ORDER BY row_id DESC, forecast_row_id DESC) = 1)
SELECT zone AS bidding_zone, cnec_name, count(*) AS n_mtus,
       regr_slope(ram, forecasted_flow) AS slope, regr_intercept(ram, forecasted_flow) AS intercept,
       CASE WHEN min(ram) < max(ram) THEN corr(ram, forecasted_flow) ** 2 END AS r_squared,
       avg(link_ptdf) AS mean_link_ptdf
FROM counted GROUP BY 1, 2 HAVING count(*) >= 24 AND count(DISTINCT forecasted_flow) > 1
