, cov_items AS (
    SELECT item_id FROM price_scorecard UNION SELECT item_id FROM lead_time_scorecard
    UNION SELECT item_id FROM quality_scorecard
)
SELECT c.item_id,
       (SELECT count(*) FROM price_scorecard p WHERE p.item_id = c.item_id) AS priced,
       (SELECT count(*) FROM lead_time_scorecard l WHERE l.item_id = c.item_id) AS timed,
       (SELECT count(*) FROM quality_scorecard q WHERE q.item_id = c.item_id) AS inspected,
       (SELECT count(*) FROM three_factor_scorecard t WHERE t.item_id = c.item_id) AS complete
FROM cov_items c
