WITH uses AS (
    SELECT *, trim(regexp_replace(lower(cnec_name), '[\pZ\t-\r\x85_/]+', ' ', 'g')) AS name_key
    FROM (SELECT cnec_name, zone, tso, t, false AS is_export FROM domain
          UNION ALL BY NAME
          SELECT cnec_name, zone AS named_zone, true AS is_export FROM exports
          WHERE NOT is_new
            AND NOT regexp_full_match(cnec_name, '[\pZ\t-\r\x85]*DK1_GB_EXP[\pZ\t-\r\x85]*'))),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY name_key, cnec_name) AS n_alike,
           count(zone) OVER (PARTITION BY name_key, zone) AS n_in_zone,
           count(tso) OVER (PARTITION BY name_key, tso) AS n_of_tso
    FROM uses WHERE name_key <> ''),
zoned AS (
    SELECT *, first(zone) OVER (PARTITION BY name_key ORDER BY n_in_zone DESC, zone) AS main_zone
    FROM counted)
SELECT name_key, first(cnec_name ORDER BY n_alike DESC, cnec_name) AS cnec_name,
       count(DISTINCT cnec_name) AS n_spellings, main_zone AS bidding_zone,
       first(tso ORDER BY n_of_tso DESC, tso) AS tso, min(t) AS first_mtu, max(t) AS last_mtu,
       count(*) FILTER (NOT is_export) AS n_domain_rows, count(*) FILTER (is_export) AS n_link_rows,
       count(*) FILTER (is_export AND named_zone IS NULL) AS n_link_no_zone,
       count(*) FILTER (named_zone <> main_zone) AS n_link_other_zone
FROM zoned GROUP BY name_key, main_zone
