SELECT row_id, file_name, concat_ws(',',
           CASE WHEN t IS NULL THEN 'no_time' END,
           CASE WHEN coalesce(zone, '') = '' THEN 'no_zone'
                WHEN zone <> bidding_zone_from THEN 'padded_zone' END,
           CASE WHEN cnec_name IS NULL THEN 'no_name' END,
           CASE WHEN tso IS NULL THEN 'no_tso' END,
           CASE WHEN cnec_type IS NULL THEN 'no_type' END,
           CASE WHEN isfinite(fmax) IS NOT TRUE OR fmax < 0 THEN 'bad_fmax'
                WHEN fmax = 0 THEN 'zero_fmax' END,
           CASE WHEN isfinite(ram) IS NOT TRUE THEN 'bad_ram' END,
           CASE WHEN isfinite(aac) IS NOT TRUE THEN 'bad_aac' END) AS reasons
FROM domain WHERE reasons <> ''
