SELECT zone AS bidding_zone, t AS date_time_utc, count(DISTINCT cnec_name) AS n_cnecs,
       count(*) FILTER (ratio_without_mncc < 0.7 AND ratio_with_mncc >= 0.7) AS n_rows_gained,
       count(*) FILTER (ratio_without_mncc >= 0.7 AND ratio_with_mncc < 0.7) AS n_rows_lost,
       (n_cnecs - count(*) FILTER (ratio_with_mncc < 0.7)) / n_cnecs AS share_with,
       (n_cnecs - count(*) FILTER (ratio_without_mncc < 0.7)) / n_cnecs AS share_without,
       CASE WHEN share_with >= 0.7 AND share_without < 0.7 THEN 'gained'
            WHEN share_with < 0.7 AND share_without >= 0.7 THEN 'lost'
            ELSE 'same' END AS verdict_change
FROM link_pairs WHERE ratio_with_mncc IS NOT NULL AND ratio_without_mncc IS NOT NULL GROUP BY 1, 2
