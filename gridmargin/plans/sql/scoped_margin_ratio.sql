SELECT row_id, t AS date_time_utc, bidding_zone_from, cnec_name, ratio
FROM scoped WHERE tso = 'TSO_DK'
