SELECT row_id, file_name,
       CASE WHEN t IS NULL THEN 'bad_time' WHEN zone IS NULL THEN 'no_zone' ELSE 'bad_price' END
           AS reason,
       NULL::BIGINT AS kept_row_id
FROM quotes ANTI JOIN usable_quotes USING (row_id)
UNION ALL
SELECT q.row_id, q.file_name, if(q.price = kept.price, 'repeat', 'conflict'), kept.row_id
FROM usable_quotes AS q JOIN first_prices AS kept USING (zone, t) WHERE q.row_id <> kept.row_id
