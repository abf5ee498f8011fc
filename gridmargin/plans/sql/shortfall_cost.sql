SELECT zone AS bidding_zone, t::DATE AS day_utc, count(*) AS n_rows,
       count(shortfall) AS n_short_rows, coalesce(sum(shortfall), 0) AS total_shortfall_mw,
       coalesce(max(shortfall), 0) AS max_shortfall_mw,
       coalesce(sum(shortfall * shadow_price) FILTER (binds), 0) AS shortfall_value
FROM (SELECT *, CASE WHEN fmax > 0 AND ratio < 0.7 THEN (0.7 - ratio) * fmax END AS shortfall
      FROM last_sound)
GROUP BY 1, 2
