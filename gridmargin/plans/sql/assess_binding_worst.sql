SELECT bidding_zone, n_mtus, n_compliant_mtus, pct_compliant
FROM assessment_reports WHERE assessment = 'assess_binding_worst'
