SELECT zone AS bidding_zone, t AS date_time_utc,
       if(c.spread = 0, 'now_converged', 'no_longer_converged') AS verdict_change,
       f.spread AS spread_first, c.spread AS spread_current
FROM spreads AS f JOIN current_spreads AS c USING (zone, t) WHERE (f.spread = 0) <> (c.spread = 0)
