SELECT * EXCLUDE (assessment) FROM assessment_reports WHERE assessment = 'assess_binding_share'
