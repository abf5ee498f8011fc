WITH delivered AS (
    SELECT 'fb_domain' AS source_table, 15 AS n_columns, file_name AS name, t FROM domain
    UNION ALL SELECT 'spot_prices', 6, file_name, t FROM quotes
    UNION ALL SELECT 'link_domain', 8, file_name, t FROM exports WHERE NOT is_new)
SELECT source_table, grouping(name) = 1 AS is_total, coalesce(name, 'ALL') AS file_name,
       count(DISTINCT name) AS n_files, count(*) AS n_rows, n_columns,
       count(*) - count(t) AS n_without_time, min(t) AS first_time, max(t) AS last_time
FROM delivered GROUP BY source_table, n_columns, ROLLUP (name)
