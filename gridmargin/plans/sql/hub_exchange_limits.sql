WITH sensitivities AS (
    SELECT file_path AS file_name, line_no AS row_id, hub, number AS ptdf
    FROM (SELECT *, unnest(['DK1', 'DK1_VL', 'DK2', 'SE4', 'NO2']) AS hub FROM link_lines)
    JOIN readings ON text = cell[hub]),
loads AS (
    SELECT t, cnec_name, fmax, ram, a.hub AS from_hub, b.hub AS to_hub, a.ptdf - b.ptdf AS d
    FROM exports JOIN sensitivities AS a USING (file_name, row_id)
    JOIN sensitivities AS b USING (file_name, row_id)
    WHERE is_new AND t IS NOT NULL AND ram IS NOT NULL AND fmax > 0 AND d > 0
      AND NOT regexp_full_match(cnec_name, '[\pZ\t-\r\x85]*DK1_GB_EXP[\pZ\t-\r\x85]*'))
SELECT t AS date_time_utc, from_hub, to_hub, count(DISTINCT cnec_name) AS n_cnecs,
       min(ram / d) + 0 AS max_exchange_mw,
       first(cnec_name ORDER BY ram / d, cnec_name) AS limiting_cnec,
       min(greatest(ram, 0.7::DOUBLE * fmax) / d) AS exchange_at_target_mw
FROM loads GROUP BY 1, 2, 3
