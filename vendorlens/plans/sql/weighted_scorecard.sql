SELECT item_id, supplier_id, price_score, lead_time_score, pass_rate_score,
       (2e0 * price_score + lead_time_score + pass_rate_score) / 4e0 AS total_score
FROM three_factor_scorecard
