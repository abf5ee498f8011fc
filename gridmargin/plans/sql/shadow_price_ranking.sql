SELECT zone AS bidding_zone,
       row_number() OVER (PARTITION BY zone ORDER BY sum(shadow_price) DESC, cnec_name)::INT
           AS cnec_rank,
       cnec_name, count(*) AS n_binding_mtus, count(*) FILTER (ratio < 0.7) AS n_failing_mtus,
       sum(shadow_price) AS total_shadow_price, max(shadow_price) AS max_shadow_price,
       100 * sum(shadow_price) / sum(sum(shadow_price)) OVER (PARTITION BY zone)
           AS pct_of_zone_total
FROM last_sound WHERE binds GROUP BY zone, cnec_name QUALIFY cnec_rank <= 5
