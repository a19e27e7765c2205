SELECT supplier_id, item_id, count(*) AS receipts, min(lead_days) AS min_days,
       max(lead_days) AS max_days, sum(lead_days) / count(lead_days) AS mean_days,
       sum(CASE WHEN lead_days <= 18 THEN 1 ELSE 0 END) / count(*) AS on_standard_share
FROM matched_receipts WHERE received_qty > 0
GROUP BY supplier_id, item_id
