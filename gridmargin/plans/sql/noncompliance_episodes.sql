WITH marked AS (
    SELECT *, (lag(score) OVER series < 0.7
               AND t <= lag(t) OVER series + INTERVAL 1 HOUR) IS NOT TRUE AS starts
    FROM scores WINDOW series AS (PARTITION BY zone ORDER BY t)),
numbered AS (
    SELECT zone, t, count(*) FILTER (starts) OVER (PARTITION BY zone ORDER BY t) AS episode
    FROM marked WHERE score < 0.7)
SELECT zone AS bidding_zone, min(t) AS first_mtu, max(t) AS last_mtu, count(DISTINCT t) AS n_mtus,
       min(ratio) AS min_score, first(cnec_name ORDER BY ratio, row_id) AS worst_cnec
FROM numbered JOIN sound USING (zone, t) GROUP BY zone, episode
