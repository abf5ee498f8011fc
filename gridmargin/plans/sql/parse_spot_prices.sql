SELECT row_id, q.file_name, t AS date_time_utc, resolution_code, map_code, q.price,
       updated_at AS update_time_utc, q.sequence_no
FROM quotes AS q JOIN spot_prices USING (row_id)
