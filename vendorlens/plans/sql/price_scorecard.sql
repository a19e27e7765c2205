SELECT * FROM price_scorecard
