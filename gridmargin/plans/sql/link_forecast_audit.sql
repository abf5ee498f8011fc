SELECT file_name, datetime_utc, count(*) FILTER (NOT is_forecast) AS n_constraint_rows,
       count(*) FILTER (is_forecast) AS n_forecast_rows,
       count(DISTINCT fref + 0) FILTER (is_forecast AND isfinite(fref)) AS n_flows,
       CASE WHEN n_forecast_rows = 0 THEN 'missing' WHEN n_flows = 0 THEN 'no_flow'
            WHEN n_flows > 1 THEN 'conflicting' WHEN n_forecast_rows > 1 THEN 'repeated'
       END AS problem
FROM (SELECT *, critical_branch_name IS NOT DISTINCT FROM 'DK1_GB_EXP' AS is_forecast
      FROM link_domain)
GROUP BY 1, 2 HAVING n_constraint_rows > 0 AND problem IS NOT NULL
