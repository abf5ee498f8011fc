WITH named AS (
    SELECT zone, cnec_name, min(cne_name) AS element,
           count(DISTINCT t) FILTER (ratio < 0.7) AS n_failing
    FROM sound GROUP BY ALL),
described AS (
    SELECT * FROM failures JOIN named USING (zone, cnec_name)),
partners AS (
    SELECT zone, a.cnec_name, b.cnec_name AS partner_cnec, count(*) AS n_both,
           max(a.n_failing + b.n_failing) - n_both AS n_either
    FROM described AS a JOIN described AS b USING (zone, t)
    WHERE a.cnec_name <> b.cnec_name AND (a.element = b.element) IS NOT TRUE GROUP BY 1, 2, 3)
SELECT zone AS bidding_zone, cnec_name,
       row_number() OVER (PARTITION BY zone, cnec_name
                          ORDER BY n_both / n_either DESC, partner_cnec)::INT AS partner_rank,
       partner_cnec, n_both, n_either, n_both / n_either AS overlap
FROM partners QUALIFY partner_rank <= 3
