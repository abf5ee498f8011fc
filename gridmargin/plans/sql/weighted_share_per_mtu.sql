WITH weights AS (
    SELECT bidding_zone_from, t,
           nullif(sum(if(ratio >= 0.7, ram + aac, 0)), 'NaN') AS good,
           nullif(sum(if(ratio < 0.7, ram + aac, 0)), 'NaN') AS bad
    FROM identified WHERE ratio IS NOT NULL GROUP BY ALL)
SELECT bidding_zone_from AS bidding_zone, t AS date_time_utc,
       good AS compliant_weight, bad AS noncompliant_weight,
       nullif(if(good + bad = 0, good * 'inf'::DOUBLE, good / (good + bad)), 'NaN') AS score
FROM weights
