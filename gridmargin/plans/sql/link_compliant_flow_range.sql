WITH limits AS (
    SELECT *, dk1 - dk1_vl AS d, (0.7 - ram / fmax) * fmax / nullif(d, 0) + 0 AS flow
    FROM exports
    WHERE NOT is_new AND zone IS NOT NULL AND t IS NOT NULL
      AND isfinite(ram) AND isfinite(dk1) AND isfinite(dk1_vl) AND isfinite(fmax) AND fmax > 0)
SELECT zone AS bidding_zone, t AS date_time_utc,
       max(flow) FILTER (d > 0) AS min_flow, min(flow) FILTER (d < 0) AS max_flow,
       count(DISTINCT cnec_name) FILTER (d = 0 AND ram / fmax < 0.7) AS n_unfixable,
       n_unfixable = 0 AND (min_flow > max_flow) IS NOT TRUE AS feasible
FROM limits GROUP BY 1, 2
