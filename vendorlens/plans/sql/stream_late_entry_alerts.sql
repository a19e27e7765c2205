-- standalone
SELECT log_id, tran_date, tran_type, item_id, entered_at,
       CAST(CAST(timezone('UTC', entered_at) AS DATE) - tran_date AS INTEGER) AS lag_days
FROM (SELECT DISTINCT * FROM movement)
WHERE tran_date IS NOT NULL AND CAST(timezone('UTC', entered_at) AS DATE) - tran_date > 30
