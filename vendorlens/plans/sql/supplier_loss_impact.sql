, last_rev AS (SELECT po_id, max(po_rev) AS po_rev FROM po_header GROUP BY po_id),
paid AS (
    SELECT supplier_id, item_id, CAST(ordered_qty AS DECIMAL(19, 6)) AS q, CAST(price AS DECIMAL(18, 6)) AS p
    FROM order_lines JOIN last_rev USING (po_id, po_rev)
    WHERE item_id IN (SELECT item_id FROM family) AND ordered_qty IS NOT NULL AND price IS NOT NULL
      AND supplier_id IS NOT NULL
),
offered AS (
    SELECT p.*, (SELECT min(CAST(l.price AS DECIMAL(18, 6))) FROM latest_prices l
                 WHERE l.item_id = p.item_id AND l.supplier_id <> p.supplier_id) AS other
    FROM paid p
)
SELECT supplier_id, count(DISTINCT item_id) AS items,
       count(DISTINCT item_id) FILTER (other IS NULL) AS sole_items,
       round(CAST(sum(q * p) AS DOUBLE), 6) AS spend,
       round(coalesce(CAST(sum(q * p) FILTER (other IS NULL) AS DOUBLE), 0), 6) AS sole_spend,
       round(CAST(sum(q * other) AS DOUBLE) - CAST(sum(q * p) FILTER (other IS NOT NULL) AS DOUBLE), 6) AS switch_cost
FROM offered GROUP BY supplier_id
