SELECT row_id, forecast_row_id, zone AS bidding_zone, t AS date_time_utc, cnec_name, mncc,
       ratio_with_mncc
FROM link_pairs WHERE forecast_row_id IS NOT NULL
