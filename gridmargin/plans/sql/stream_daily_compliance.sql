WITH per_mtu AS (
    SELECT zone, t, min(ratio) FILTER (NOT too_late) AS score, count(*) FILTER (too_late) AS n_late
    FROM (SELECT *, (published_at >= t::DATE + INTERVAL 72 HOUR) IS TRUE AS too_late FROM sound)
    GROUP BY zone, t)
SELECT zone AS bidding_zone, t::DATE AS day_utc, count(score) AS n_mtus,
       count(*) FILTER (score >= 0.7) AS n_compliant_mtus,
       100 * n_compliant_mtus / nullif(n_mtus, 0) AS pct_compliant,
       sum(n_late)::BIGINT AS n_too_late_rows
FROM per_mtu GROUP BY 1, 2
