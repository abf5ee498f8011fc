WITH centred AS (
    SELECT * FROM sound JOIN (
        SELECT zone, cnec_name, list_sort(list(ratio))[(count(*) + 1) // 2] AS median_ratio
        FROM sound GROUP BY 1, 2 HAVING count(*) >= 24) USING (zone, cnec_name)),
scales AS (
    SELECT zone, cnec_name, list_sort(list(abs(ratio - median_ratio)))[(count(*) + 1) // 2] AS mad
    FROM centred GROUP BY 1, 2)
SELECT row_id, zone AS bidding_zone, cnec_name, t AS date_time_utc, ratio, median_ratio, mad
FROM centred JOIN scales USING (zone, cnec_name)
WHERE mad > 0 AND abs(ratio - median_ratio) > 10 * mad
