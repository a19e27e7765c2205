SELECT (SELECT as_of FROM params) AS as_of, 'three_factor' AS card, item_id, supplier_id, price_score,
       lead_time_score, pass_rate_score, total_score
FROM three_factor_scorecard
UNION ALL
SELECT (SELECT as_of FROM params) AS as_of, 'two_factor' AS card, item_id, supplier_id, price_score,
       lead_time_score, CAST(NULL AS DOUBLE) AS pass_rate_score, total_score
FROM two_factor_scorecard
