SELECT zone AS bidding_zone, pct AS pct_of_time, len(descending) AS n_mtus,
       descending[(pct * len(descending) + 99) // 100] AS margin
FROM (SELECT zone, list(score ORDER BY score DESC) AS descending, unnest(range(1, 101))::INT AS pct
      FROM scores GROUP BY zone)
