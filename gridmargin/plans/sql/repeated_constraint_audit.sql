SELECT zone AS bidding_zone, t AS date_time_utc, cnec_name, count(*) AS n_rows,
       count(DISTINCT file_name) AS n_files, count(DISTINCT (fmax, ram + 0, aac + 0)) AS n_versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio,
       min_ratio < 0.7 AND max_ratio >= 0.7 AS verdict_differs
FROM sound GROUP BY 1, 2, 3 HAVING count(*) > 1
