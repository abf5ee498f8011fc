WITH arrivals AS (
    SELECT *, date_trunc('day', coalesce(arrived, t)) + INTERVAL 1 DAY AS known_from,
           date_trunc('month', t)::DATE AS month_start
    FROM (SELECT t, zone, cnec_name, cnec_type, fmax, ram, aac, row_id, published_at AS arrived
          FROM domain WHERE t IS NOT NULL AND zone IS NOT NULL AND cnec_name IS NOT NULL
          UNION ALL BY NAME
          SELECT t, zone, cnec_name, if(change_type = 'UPSERT', cnec_type, NULL) AS cnec_type,
                 fmax, ram, aac, issued_at, revision_id, timezone('UTC', issued_at) AS arrived
          FROM revisions)),
cut_offs AS (
    SELECT DISTINCT zone, month_start, known_from AS as_of FROM arrivals),
states AS (
    SELECT * FROM cut_offs JOIN arrivals USING (zone, month_start) WHERE known_from <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, t, zone, cnec_name
        ORDER BY issued_at DESC NULLS LAST, revision_id DESC NULLS LAST, row_id DESC) = 1),
verdicts AS (
    SELECT zone, month_start, as_of, t,
           min((ram + aac) / fmax) FILTER (cnec_type = 'BRANCH' AND fmax <> 0 AND isfinite(fmax)
                                           AND isfinite(ram) AND isfinite(aac)) >= 0.7 AS complies
    FROM states GROUP BY ALL),
compared AS (
    SELECT *, lag(complies) OVER (PARTITION BY zone, t ORDER BY as_of) AS complied FROM verdicts)
SELECT zone AS bidding_zone, month_start, as_of, count(complies) AS n_mtus,
       count(*) FILTER (complies) AS n_compliant_mtus,
       100 * n_compliant_mtus / nullif(n_mtus, 0) AS pct_compliant,
       count(complies) FILTER (complied IS NULL) AS n_added,
       count(complied) FILTER (complies IS NULL) AS n_removed,
       count(*) FILTER (complies AND NOT complied) AS n_gained,
       count(*) FILTER (complied AND NOT complies) AS n_lost
FROM compared GROUP BY 1, 2, 3 HAVING n_added + n_removed + n_gained + n_lost > 0
