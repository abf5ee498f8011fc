WITH rated AS (
    SELECT *, date_trunc('month', t)::DATE AS month_start,
           max(fmax) OVER (PARTITION BY zone, cnec_name, month_start) AS full_fmax
    FROM sound),
per_mtu AS (
    SELECT zone, month_start, t, bool_and(ratio >= 0.7) AS complies,
           bool_or(ram / fmax < 0.7) AS needs_aac,
           bool_or((ram + aac) / if(fmax > 0, full_fmax, fmax) < 0.7) AS needs_derating
    FROM rated GROUP BY ALL)
SELECT zone AS bidding_zone, month_start, count(*) AS n_mtus,
       count(*) FILTER (complies) AS n_compliant_mtus,
       100 * n_compliant_mtus / n_mtus AS pct_compliant,
       count(*) FILTER (complies AND needs_aac) AS n_owed_to_aac,
       count(*) FILTER (complies AND needs_derating) AS n_owed_to_derating
FROM per_mtu GROUP BY 1, 2
