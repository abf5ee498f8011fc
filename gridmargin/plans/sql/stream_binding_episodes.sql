WITH marked AS (
    SELECT *, (t <= lag(t) OVER (PARTITION BY zone, cnec_name ORDER BY t) + INTERVAL 2 HOUR)
                  IS NOT TRUE AS starts
    FROM sound WHERE binds),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY zone, cnec_name ORDER BY t) AS episode
    FROM marked)
SELECT zone AS bidding_zone, cnec_name, min(t) AS first_mtu, max(t) AS last_mtu,
       count(DISTINCT t) AS n_mtus, max(shadow_price) AS max_shadow_price, min(ratio) AS min_ratio
FROM numbered GROUP BY zone, cnec_name, episode
