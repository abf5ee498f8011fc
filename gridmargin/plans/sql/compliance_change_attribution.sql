WITH months AS (
    SELECT zone, date_trunc('month', t)::DATE AS month, count(*) AS n_mtus FROM scores GROUP BY ALL),
parts AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY zone, t) AS part FROM failures),
monthly AS (
    SELECT zone, cnec_name, date_trunc('month', t)::DATE AS month, coalesce(sum(part), 0) AS parts
    FROM (SELECT DISTINCT zone, t, cnec_name FROM sound) LEFT JOIN parts USING (zone, t, cnec_name)
    GROUP BY ALL),
steps AS (
    SELECT later.zone, earlier.month AS month_before, later.month AS month_start
    FROM months AS later JOIN months AS earlier
      ON earlier.zone = later.zone AND earlier.month + INTERVAL 1 MONTH = later.month),
compared AS (
    SELECT zone, month_start, cnec_name,
           max(100 * parts / n_mtus) FILTER (month = month_before) AS earlier,
           max(100 * parts / n_mtus) FILTER (month = month_start) AS later
    FROM monthly JOIN months USING (zone, month) JOIN steps USING (zone) GROUP BY ALL)
SELECT zone AS bidding_zone, month_start, cnec_name,
       coalesce(earlier, 0) AS points_before, coalesce(later, 0) AS points_now,
       if(abs(points_before - points_now) < 1e-9, 0, points_before - points_now) AS contribution,
       CASE WHEN earlier IS NULL THEN 'new' WHEN later IS NULL THEN 'retired'
            ELSE 'continuing' END AS presence
FROM compared WHERE earlier > 0 OR later > 0
