SELECT a.zone AS bidding_zone, a.method_name AS method_a, b.method_name AS method_b,
       count(*) FILTER (a.score >= 0.7 AND b.score >= 0.7) AS n_both,
       count(*) FILTER (a.score >= 0.7 AND b.score < 0.7) AS n_only_a,
       count(*) FILTER (a.score < 0.7 AND b.score >= 0.7) AS n_only_b,
       count(*) FILTER (a.score < 0.7 AND b.score < 0.7) AS n_neither,
       100 * (n_both + n_neither) / count(*) AS pct_agree
FROM method_rows AS a
JOIN method_rows AS b ON a.zone = b.zone AND a.t = b.t AND a.method_name < b.method_name
GROUP BY 1, 2, 3
