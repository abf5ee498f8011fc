SELECT zone AS bidding_zone, t AS date_time_utc, count(*) AS n_rows, min(ratio) AS worst,
       first(cnec_name ORDER BY ratio, row_id) AS worst_cnec,
       (count(DISTINCT cnec_name) - count(*) FILTER (ratio < 0.7))
           / count(DISTINCT cnec_name) AS compliant_share
FROM sound GROUP BY 1, 2
