SELECT item_id, min(supplier_id) AS supplier_id, min(price) AS price
FROM latest_prices WHERE supplier_id IS NOT NULL
GROUP BY item_id HAVING count(*) = 1
