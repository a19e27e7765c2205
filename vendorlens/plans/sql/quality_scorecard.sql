SELECT * FROM quality_scorecard
