WITH
-- Constraints. `zone` is trimmed, `t` is the MTU, and NaN is null. Stored columns are tested with
-- isnan, because Parquet statistics leave NaN out and DuckDB would drop a comparison with it.
domain AS (
    SELECT *, nullif((ram + aac) / nullif(fmax, 0), 'NaN') AS ratio,
           coalesce(isfinite(shadow_price) AND shadow_price > 0, false) AS binds
    FROM (
        SELECT * REPLACE (if(isnan(fmax), NULL, fmax) AS fmax, if(isnan(ram), NULL, ram) AS ram,
                          if(isnan(aac), NULL, aac) AS aac,
                          if(isnan(shadow_price), NULL, shadow_price) AS shadow_price,
                          timezone('UTC', published_at) AS published_at),
               timezone('UTC', date_time_utc) AS t,
               regexp_replace(bidding_zone_from, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                   AS zone
        FROM fb_domain)),
scoped AS (
    SELECT *, CASE WHEN shadow_price > 0 THEN ratio ELSE 1 END AS credited
    FROM domain WHERE cnec_type = 'BRANCH' AND fmax IS DISTINCT FROM 0),
identified AS (
    SELECT * FROM scoped WHERE t IS NOT NULL AND zone IS NOT NULL AND cnec_name IS NOT NULL),
sound AS (
    SELECT * FROM identified WHERE isfinite(ram) AND isfinite(aac) AND isfinite(fmax)),
last_sound AS (
    SELECT * FROM sound
    QUALIFY row_number() OVER (PARTITION BY zone, cnec_name, t ORDER BY row_id DESC) = 1),
scores AS (
    SELECT zone, t, min(ratio) AS score FROM sound GROUP BY ALL),
failures AS (
    SELECT DISTINCT zone, t, cnec_name FROM sound WHERE ratio < 0.7),

-- Published and revised versions of constraint rows.
published AS (
    SELECT * FROM domain WHERE t IS NOT NULL AND zone IS NOT NULL AND cnec_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t, zone, cnec_name ORDER BY row_id DESC) = 1),
revisions AS (
    SELECT *, timezone('UTC', date_time_utc) AS t,
           regexp_replace(bidding_zone_from, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS zone
    FROM domain_revisions
    WHERE change_type IN ('UPSERT', 'DELETE') AND date_time_utc IS NOT NULL
      AND bidding_zone_from IS NOT NULL AND cnec_name IS NOT NULL),
revised AS (
    SELECT t, zone, cnec_name, tso, cnec_type, fmax, ram, aac, shadow_price, non_redundant,
           NULL::BIGINT AS revision_id
    FROM published ANTI JOIN revisions USING (t, zone, cnec_name)
    UNION ALL
    SELECT t, zone, cnec_name, tso, cnec_type,
           if(isnan(fmax), NULL, fmax), if(isnan(ram), NULL, ram),
           if(isnan(aac), NULL, aac), if(isnan(shadow_price), NULL, shadow_price),
           non_redundant, revision_id
    FROM revisions
    QUALIFY change_type = 'UPSERT' AND row_number() OVER (
        PARTITION BY t, zone, cnec_name ORDER BY issued_at DESC NULLS LAST, revision_id DESC) = 1),

-- Text files, as one map from header name to value per data line.
spot_fields AS (
    SELECT file_path, line_no, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM (SELECT *,
                 regexp_extract_all(chr(9) || line_text, '\t("(?:[^"]|"")*"|[^\t]*)', 1) AS fields
          FROM spot_file_lines
          WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%' AND line_text <> '')),
spot_values AS (
    SELECT *, nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS value
    FROM spot_fields),
spot_lines AS (
    SELECT file_path, line_no,
           map_from_entries(list((header, value)) FILTER (header IS NOT NULL)) AS cell
    FROM spot_values LEFT JOIN (
        SELECT file_path, min(position) AS position,
               regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS header
        FROM spot_values WHERE line_no = 1 GROUP BY ALL) USING (file_path, position)
    WHERE line_no <> 1 GROUP BY ALL),
link_fields AS (
    SELECT file_path, line_no, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM (SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
          FROM link_file_lines
          WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%' AND line_text <> '')),
link_values AS (
    SELECT *, nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS value
    FROM link_fields),
link_lines AS (
    SELECT file_path, line_no,
           map_from_entries(list((header, value)) FILTER (header IS NOT NULL)) AS cell
    FROM link_values LEFT JOIN (
        SELECT file_path, min(position) AS position, value AS header
        FROM link_values WHERE line_no = 1 GROUP BY ALL) USING (file_path, position)
    WHERE line_no <> 1 GROUP BY ALL),

-- Every piece of delivered text, with what it means as a time, a number and a price.
texts AS (
    SELECT text, regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare
    FROM (SELECT unnest([date_time_utc, price, update_time_utc, sequence_no]) AS text
          FROM spot_prices
          UNION SELECT datetime_utc FROM link_domain
          UNION SELECT value FROM spot_values
          UNION SELECT value FROM link_values)),
text_parts AS (
    SELECT text,
           regexp_extract(
               bare,
               '^(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
               || '(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['day', 'minute', 'second', 'sign', 'hours', 'minutes']) AS part,
           [CASE WHEN regexp_full_match(spelling, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(spelling AS DOUBLE))
                 THEN try_cast(spelling AS DOUBLE) + 0 END
            FOR spelling IN [bare, replace(bare, ',', '.')]] AS numbers
    FROM texts),
readings AS (
    SELECT text, numbers[1] AS number, numbers[2] AS price,
           try_cast(part.day || ' ' || part.minute || coalesce(nullif(part.second, ''), ':00')
                    AS TIMESTAMP)
           - to_minutes(coalesce(60 * try_cast(part.sign || part.hours AS INT)
                                 + try_cast(part.sign || part.minutes AS INT), 0)) AS instant
    FROM text_parts),

-- Prices and their convergence.
quotes AS (
    SELECT row_id, file_name, start.instant AS t, amount.price,
           updated.instant AS updated_at, sequence.number AS sequence_no,
           regexp_replace(map_code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS zone
    FROM spot_prices
    LEFT JOIN readings AS start ON start.text = date_time_utc
    LEFT JOIN readings AS amount ON amount.text = spot_prices.price
    LEFT JOIN readings AS updated ON updated.text = update_time_utc
    LEFT JOIN readings AS sequence ON sequence.text = spot_prices.sequence_no),
usable_quotes AS (
    SELECT * FROM quotes WHERE t IS NOT NULL AND zone IS NOT NULL AND price IS NOT NULL),
first_prices AS (
    SELECT * FROM usable_quotes
    QUALIFY row_number() OVER (PARTITION BY zone, t ORDER BY row_id) = 1),
current_prices AS (
    SELECT * FROM usable_quotes
    QUALIFY row_number() OVER (
        PARTITION BY zone, t
        ORDER BY updated_at DESC NULLS LAST, sequence_no DESC NULLS LAST, row_id DESC) = 1),
members AS (
    SELECT *, count(*) OVER (PARTITION BY assessed_zone) AS n_members
    FROM (SELECT DISTINCT assessed_zone, member_zone FROM zone_groups
          WHERE assessed_zone IS NOT NULL AND member_zone IS NOT NULL)),
spreads AS (
    SELECT assessed_zone AS zone, t, n_members, min(price) AS price,
           max(price) - min(price) AS spread
    FROM members JOIN first_prices ON zone = member_zone
    GROUP BY ALL HAVING count(*) = n_members),
current_spreads AS (
    SELECT assessed_zone AS zone, t, count(*) AS n_priced,
           CASE WHEN count(*) = max(n_members) THEN max(price) - min(price) END AS spread
    FROM members JOIN current_prices ON zone = member_zone GROUP BY ALL),
converged AS (
    SELECT * FROM spreads WHERE spread = 0),
home_prices AS (
    SELECT t, max(price) FILTER (zone = 'DK1') AS dk1, max(price) FILTER (zone = 'DK2') AS dk2,
           max(price) FILTER (zone = 'SE4') AS se4, max(price) FILTER (zone = 'NO2') AS no2
    FROM first_prices GROUP BY t),

-- Interconnector exports, loaded and new, each row paired with the forecasts of its period.
new_exports AS (
    SELECT line_no AS row_id, file_path AS file_name, cell['Datetime_UTC'] AS datetime_utc,
           cell['criticalBranch_name'] AS critical_branch_name, cell['tsoOrigin'] AS tso_origin,
           a.number AS fmax, b.number AS ram, c.number AS fref, d.number AS dk1, e.number AS dk1_vl
    FROM link_lines
    LEFT JOIN readings AS a ON a.text = cell['fMax']
    LEFT JOIN readings AS b ON b.text = cell['ram']
    LEFT JOIN readings AS c ON c.text = cell['fRef']
    LEFT JOIN readings AS d ON d.text = cell['DK1']
    LEFT JOIN readings AS e ON e.text = cell['DK1_VL']),
exports AS (
    SELECT e.*, instant AS t, critical_branch_name AS cnec_name,
           nullif(regexp_extract(critical_branch_name,
                                 '(?:^|[^\pL\pN_])(DK1|DK2)(?:$|[^\pL\pN_])', 1), '') AS zone
    FROM (SELECT *, false AS is_new FROM link_domain
          UNION ALL BY NAME SELECT *, true AS is_new FROM new_exports) AS e
    LEFT JOIN readings ON text = datetime_utc),
export_pairs AS (
    SELECT *,
           nullif(if(fmax = 0, (ram + mncc) * 'inf'::DOUBLE, (ram + mncc) / fmax), 'NaN') + 0
               AS ratio_with_mncc,
           nullif(if(fmax = 0, ram * 'inf'::DOUBLE, ram / fmax), 'NaN') + 0 AS ratio_without_mncc
    FROM (SELECT c.*, f.row_id AS forecast_row_id,
                 if(isnan(f.fref), NULL, f.fref) + 0 AS forecasted_flow,
                 nullif(c.dk1 - c.dk1_vl, 'NaN') + 0 AS link_ptdf,
                 nullif((c.dk1 - c.dk1_vl) * f.fref, 'NaN') + 0 AS mncc
          FROM exports AS c
          LEFT JOIN (SELECT * FROM exports WHERE cnec_name = 'DK1_GB_EXP') AS f
            ON f.is_new = c.is_new AND f.file_name = c.file_name
           AND f.datetime_utc IS NOT DISTINCT FROM c.datetime_utc)),
link_pairs AS (
    SELECT * FROM export_pairs WHERE NOT is_new AND zone IS NOT NULL AND t IS NOT NULL),

-- The six methods on the same rows.
method_scores AS (
    SELECT zone, t, min(ratio) AS worst,
           (count(DISTINCT cnec_name) - count(*) FILTER (ratio < 0.7))
               / count(DISTINCT cnec_name) AS compliant_share,
           sum(if(ratio >= 0.7, ram + aac, 0)) / nullif(sum(ram + aac), 0) AS weighted_share,
           min(credited) AS binding_worst,
           (count(DISTINCT cnec_name) - count(*) FILTER (credited < 0.7))
               / count(DISTINCT cnec_name) AS binding_share,
           min(ratio) FILTER (non_redundant AND spread IS NULL) AS unconverged_worst
    FROM sound LEFT JOIN converged USING (zone, t) GROUP BY ALL),
method_rows AS (
    SELECT * FROM method_scores UNPIVOT (score FOR method_name IN (
        worst, compliant_share, weighted_share, binding_worst, binding_share, unconverged_worst))),

-- The eight assessments of the home zones.
home AS (
    SELECT * FROM identified WHERE tso = 'TSO_DK' AND zone IN ('DK1', 'DK2')),
home_as_written AS (
    SELECT * FROM home WHERE zone = bidding_zone_from),
assessment_scores AS (
    SELECT 'assess_worst_constraint' AS assessment, zone, t, min(ratio) AS score
    FROM home GROUP BY ALL
    UNION ALL
    SELECT 'assess_compliant_share', zone, t,
           (count(DISTINCT cnec_name) - count(*) FILTER (ratio < 0.7))
               / count(DISTINCT cnec_name)
    FROM home_as_written WHERE ratio IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'assess_weighted_share', zone, t,
           nullif(if(total = 0, compliant * 'inf'::DOUBLE, compliant / total), 'NaN')
    FROM (SELECT zone, t, sum(if(ratio >= 0.7, ram + aac, 0)) AS compliant, sum(ram + aac) AS total
          FROM home_as_written WHERE ratio IS NOT NULL GROUP BY ALL)
    UNION ALL
    SELECT 'assess_binding_worst', zone, t, min(credited) FROM home_as_written GROUP BY ALL
    UNION ALL
    SELECT 'assess_binding_share', zone, t,
           (count(DISTINCT cnec_name) - count(*) FILTER (credited < 0.7))
               / count(DISTINCT cnec_name)
    FROM home_as_written WHERE credited IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'assess_unconverged', zone, t, min(ratio)
    FROM home LEFT JOIN home_prices USING (t)
    WHERE non_redundant AND (dk1 = dk2 AND (zone = 'DK1' OR dk2 = se4)) IS NOT TRUE GROUP BY ALL
    UNION ALL
    SELECT 'assess_link_with_mncc', zone, t,
           (count(DISTINCT cnec_name) - count(*) FILTER (ratio_with_mncc < 0.7))
               / count(DISTINCT cnec_name)
    FROM link_pairs WHERE ratio_with_mncc IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'assess_link_without_mncc', zone, t,
           (count(DISTINCT cnec_name) - count(*) FILTER (ratio_without_mncc < 0.7))
               / count(DISTINCT cnec_name)
    FROM link_pairs WHERE ratio_without_mncc IS NOT NULL GROUP BY ALL),
assessment_reports AS (
    SELECT assessment, zone AS bidding_zone, count(*) AS n_mtus,
           count(*) FILTER (score >= 0.7) AS n_compliant_mtus,
           100 * n_compliant_mtus / n_mtus AS pct_compliant,
           100 * count(*) FILTER (score < 0.2) / n_mtus AS pct_below_20,
           100 * count(*) FILTER (score >= 0.2 AND score < 0.5) / n_mtus AS pct_20_to_50,
           100 * count(*) FILTER (score >= 0.5 AND score < 0.7) / n_mtus AS pct_50_to_70,
           100 * count(*) FILTER (score >= 0.7 AND isfinite(score)) / n_mtus AS pct_from_70
    FROM assessment_scores WHERE score IS NOT NULL GROUP BY assessment, zone)
