WITH limiting AS (
    SELECT * FROM sound
    QUALIFY row_number() OVER (PARTITION BY zone, t ORDER BY ratio, row_id) = 1 AND ratio < 0.7)
SELECT zone AS bidding_zone,
       row_number() OVER (PARTITION BY zone ORDER BY count(*) DESC, cnec_name)::INT AS cnec_rank,
       cnec_name, count(*) AS n_limiting_mtus, min(ratio) AS min_ratio,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY zone) AS pct_of_failing_mtus
FROM limiting GROUP BY zone, cnec_name QUALIFY cnec_rank <= 5
