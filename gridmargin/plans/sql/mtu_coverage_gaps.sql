WITH covered AS (
    SELECT 'fb_domain' AS source_table, zone, date_trunc('hour', t) AS hour FROM sound
    UNION SELECT 'spot_prices', zone, date_trunc('hour', t) FROM usable_quotes),
expected AS (
    SELECT source_table, zone, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT source_table, zone, min(hour) OVER source AS first,
                 max(hour) OVER source AS last
          FROM covered WINDOW source AS (PARTITION BY source_table))),
missing AS (
    SELECT *,
           hour - to_hours(row_number() OVER (PARTITION BY source_table, zone ORDER BY hour)) AS run
    FROM expected ANTI JOIN covered USING (source_table, zone, hour))
SELECT source_table, zone AS bidding_zone, min(hour) AS first_hour, max(hour) AS last_hour,
       count(*) AS n_hours
FROM missing GROUP BY source_table, zone, run
