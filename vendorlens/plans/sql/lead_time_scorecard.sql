SELECT item_id, supplier_id, lead_time_score FROM lead_time_scorecard
