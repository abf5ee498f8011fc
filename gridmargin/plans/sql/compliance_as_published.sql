SELECT zone AS bidding_zone, sum(n_late)::BIGINT AS n_late_rows, count(*) AS n_mtus,
       count(*) - count(timely) AS n_unknown_mtus,
       count(*) FILTER (timely >= 0.7) AS n_compliant_timely,
       count(*) FILTER (final >= 0.7) AS n_compliant_final,
       count(*) FILTER (timely >= 0.7 AND final < 0.7) AS n_overturned
FROM (SELECT zone, t, count(*) FILTER ((published_at < t) IS NOT TRUE) AS n_late,
             min(ratio) FILTER (published_at < t) AS timely, min(ratio) AS final
      FROM sound GROUP BY zone, t)
GROUP BY 1
