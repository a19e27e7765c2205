SELECT * FROM three_factor_scorecard
