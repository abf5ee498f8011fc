WITH crossings AS (
    SELECT zone, t, ratio,
           regexp_replace(bidding_zone_to, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS far
    FROM sound),
directions AS (
    SELECT least(zone, far) AS zone_a, greatest(zone, far) AS zone_b, t, min(ratio) AS either,
           min(ratio) FILTER (zone < far) AS ab, min(ratio) FILTER (zone > far) AS ba
    FROM crossings WHERE zone <> far GROUP BY 1, 2, 3)
SELECT zone_a, zone_b, date_trunc('month', t)::DATE AS month_start,
       count(ab) AS n_mtus_ab, count(ba) AS n_mtus_ba,
       count(*) FILTER (ab >= 0.7) AS n_compliant_ab, count(*) FILTER (ba >= 0.7) AS n_compliant_ba,
       count(*) AS n_mtus, count(*) FILTER (either >= 0.7) AS n_compliant_mtus
FROM directions GROUP BY 1, 2, 3
