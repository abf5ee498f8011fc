SELECT bidding_zone_from AS bidding_zone, t AS date_time_utc,
       count(DISTINCT cnec_name) AS n_cnecs, count(*) FILTER (ratio < 0.7) AS n_noncompliant,
       (n_cnecs - n_noncompliant) / n_cnecs AS score
FROM identified WHERE ratio IS NOT NULL GROUP BY 1, 2
