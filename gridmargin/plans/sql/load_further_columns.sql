WITH further AS (
    SELECT DISTINCT 'spot_file_lines' AS source_table, file_path,
           regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS column_name
    FROM spot_values
    WHERE line_no = 1 AND column_name NOT IN (
        '', 'DateTime(UTC)', 'MapCode', 'Price[Currency/MWh]', 'UpdateTime(UTC)', 'Sequence')
    UNION
    SELECT 'link_file_lines', file_path, value FROM link_values
    WHERE line_no = 1 AND value NOT IN (
        'Datetime_UTC', 'criticalBranch_name', 'tsoOrigin', 'fMax', 'ram', 'fRef', 'DK1', 'DK1_VL')),
all_lines AS (
    SELECT 'spot_file_lines' AS source_table, * FROM spot_lines
    UNION ALL SELECT 'link_file_lines', * FROM link_lines)
SELECT source_table, file_path, line_no, column_name, cell[column_name] AS value_text,
       number AS value_number
FROM all_lines JOIN further USING (source_table, file_path)
LEFT JOIN readings ON text = cell[column_name]
