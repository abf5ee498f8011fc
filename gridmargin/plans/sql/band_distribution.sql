WITH worst AS (
    SELECT zone, t, min(ratio) AS score FROM identified WHERE ratio IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT *, unnest([0, 1, 2, 3]) AS band_index,
           ['-inf', '0.2', '0.5', '0.7', 'inf']::DOUBLE[] AS edges
    FROM (SELECT *, unnest([70, 60]) AS threshold_pct FROM worst)),
judged AS (
    SELECT *, score >= edges[band_index + 1] AND score < edges[band_index + 2] AS inside,
           score >= threshold_pct / 100 AS complies
    FROM cells)
SELECT zone AS bidding_zone, threshold_pct, band_index,
       ['MACZT < 20%', '20% ≤ MACZT < 50%', '50% ≤ MACZT < 70%', 'MACZT ≥ 70%'][band_index + 1]
           AS band,
       100 * count(*) FILTER (inside AND complies) / count(*) AS pct_compliant,
       100 * count(*) FILTER (inside AND NOT complies) / count(*) AS pct_noncompliant
FROM judged GROUP BY 1, 2, 3
