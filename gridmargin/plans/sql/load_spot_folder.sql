SELECT file_path, start.instant AS date_time_utc, cell['MapCode'] AS map_code, amount.price,
       updated.instant AS update_time_utc, sequence.number AS sequence_no
FROM spot_lines
LEFT JOIN readings AS start ON start.text = cell['DateTime(UTC)']
LEFT JOIN readings AS amount ON amount.text = cell['Price[Currency/MWh]']
LEFT JOIN readings AS updated ON updated.text = cell['UpdateTime(UTC)']
LEFT JOIN readings AS sequence ON sequence.text = cell['Sequence']
