SELECT supplier_id, item_id,
       CAST(coalesce(sum(CASE WHEN qty > 0 THEN qty END), 0) AS DECIMAL(30, 6)) AS received,
       CAST(coalesce(-sum(CASE WHEN qty < 0 THEN qty END), 0) AS DECIMAL(30, 6)) AS returned,
       CAST(coalesce(-sum(CASE WHEN qty < 0 THEN qty END), 0) AS DOUBLE)
         / NULLIF(CAST(coalesce(sum(CASE WHEN qty > 0 THEN qty END), 0) AS DOUBLE), 0) AS return_rate
FROM mv, params
WHERE tran_type = 12 AND tran_date > params.start AND supplier_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY supplier_id, item_id
