SELECT * FROM two_factor_scorecard
