SELECT log_id, order_date, supplier_id, po_id, item_id, lead_days, points, score FROM receipt_lead_scores
