SELECT row_id, forecast_row_id, t AS date_time_utc, cnec_name, zone AS bidding_zone,
       forecasted_flow, link_ptdf, mncc, ratio_with_mncc, ratio_without_mncc
FROM export_pairs WHERE NOT is_new
