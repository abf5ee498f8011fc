WITH d AS (
    SELECT t, cnec_name, row_id, fmax, ram FROM domain WHERE zone IN ('DK1', 'DK2')
    QUALIFY row_number() OVER (PARTITION BY t, cnec_name ORDER BY row_id) = 1),
l AS (
    SELECT t, cnec_name, row_id,
           if(isnan(fmax), NULL, fmax) AS fmax, if(isnan(ram), NULL, ram) AS ram
    FROM exports WHERE NOT is_new AND cnec_name <> 'DK1_GB_EXP'
    QUALIFY row_number() OVER (PARTITION BY t, cnec_name ORDER BY row_id) = 1)
SELECT t AS date_time_utc, cnec_name,
       CASE WHEN l.row_id IS NULL THEN 'only_domain' WHEN d.row_id IS NULL THEN 'only_link'
            WHEN d.fmax IS DISTINCT FROM l.fmax OR d.ram IS DISTINCT FROM l.ram THEN 'differs'
       END AS finding,
       d.fmax AS domain_fmax, d.ram AS domain_ram, l.fmax AS link_fmax, l.ram AS link_ram
FROM d FULL JOIN l USING (t, cnec_name)
WHERE t IS NOT NULL AND cnec_name IS NOT NULL AND finding IS NOT NULL
