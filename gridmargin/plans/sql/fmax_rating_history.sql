WITH ratings AS (
    SELECT zone, cnec_name, t, fmax + 0 AS fmax FROM domain
    WHERE cnec_type = 'BRANCH' AND isfinite(fmax)
      AND t IS NOT NULL AND zone IS NOT NULL AND cnec_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone, cnec_name, t ORDER BY row_id DESC) = 1),
changes AS (
    SELECT *, lag(fmax) OVER series AS previous_fmax, row_number() OVER series AS position,
           count(*) OVER (PARTITION BY zone, cnec_name) AS n_rows
    FROM ratings WINDOW series AS (PARTITION BY zone, cnec_name ORDER BY t)
    QUALIFY previous_fmax IS DISTINCT FROM fmax)
SELECT zone AS bidding_zone, cnec_name, t AS valid_from, lead(t) OVER versions AS valid_to,
       fmax, previous_fmax, coalesce(lead(position) OVER versions, n_rows + 1) - position AS n_mtus
FROM changes WINDOW versions AS (PARTITION BY zone, cnec_name ORDER BY t)
