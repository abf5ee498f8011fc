WITH touched AS (
    SELECT zone, t, count(DISTINCT revision_id) AS n_revisions FROM revisions GROUP BY ALL),
both_states AS (
    SELECT zone, t, min((ram + aac) / fmax) FILTER (NOT is_revised) AS score_before,
           min((ram + aac) / fmax) FILTER (is_revised) AS score_after
    FROM (SELECT *, false AS is_revised FROM published
          UNION ALL BY NAME SELECT *, true AS is_revised FROM revised)
    WHERE cnec_type = 'BRANCH' AND isfinite(ram) AND isfinite(aac) AND isfinite(fmax) AND fmax <> 0
    GROUP BY ALL)
SELECT zone AS bidding_zone, t AS date_time_utc, n_revisions, score_before, score_after,
       CASE WHEN score_before IS NULL AND score_after IS NOT NULL THEN 'added'
            WHEN score_before IS NOT NULL AND score_after IS NULL THEN 'removed'
            WHEN score_before < 0.7 AND score_after >= 0.7 THEN 'gained'
            WHEN score_before >= 0.7 AND score_after < 0.7 THEN 'lost'
            ELSE 'same' END AS verdict_change
FROM touched LEFT JOIN both_states USING (zone, t)
