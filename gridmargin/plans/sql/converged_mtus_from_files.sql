WITH delivered AS (
    SELECT file_path, line_no, start.instant AS t, amount.price,
           regexp_replace(cell['MapCode'], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS zone
    FROM spot_lines
    JOIN readings AS start ON start.text = cell['DateTime(UTC)']
    JOIN readings AS amount ON amount.text = cell['Price[Currency/MWh]']),
kept AS (
    SELECT * FROM delivered WHERE t IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone, t ORDER BY file_path, line_no) = 1)
SELECT assessed_zone AS bidding_zone, t AS date_time_utc, min(kept.price) AS price
FROM members JOIN kept ON zone = member_zone
GROUP BY 1, 2 HAVING count(*) = max(n_members) AND min(kept.price) = max(kept.price)
