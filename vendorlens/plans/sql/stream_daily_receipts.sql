-- standalone
SELECT tran_date, item_id, supplier_id, count(*) AS receipts,
       CAST(coalesce(sum(CASE WHEN qty > 0 THEN qty END), 0) AS DECIMAL(30, 6)) AS received_qty,
       CAST(coalesce(-sum(CASE WHEN qty < 0 THEN qty END), 0) AS DECIMAL(30, 6)) AS returned_qty
FROM (SELECT DISTINCT * FROM movement) m
WHERE tran_type = 12 AND tran_date IS NOT NULL
GROUP BY tran_date, item_id, supplier_id
