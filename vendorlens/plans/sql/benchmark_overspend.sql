, last_rev AS (SELECT po_id, max(po_rev) AS po_rev FROM po_header GROUP BY po_id),
spent AS (
    SELECT item_id, supplier_id, CAST(sum(ordered_qty) AS DECIMAL(30, 6)) AS quantity,
           CAST(sum(CAST(ordered_qty AS DECIMAL(19, 6)) * CAST(price AS DECIMAL(18, 6))) AS DOUBLE) AS spend
    FROM order_lines JOIN last_rev USING (po_id, po_rev)
    WHERE item_id IN (SELECT item_id FROM family) AND ordered_qty IS NOT NULL AND price IS NOT NULL
    GROUP BY item_id, supplier_id
),
compared AS (
    SELECT s.*, b.benchmark, spend - CAST(quantity AS DOUBLE) * b.benchmark AS x
    FROM spent s LEFT JOIN price_benchmarks b ON s.item_id = b.item_id
)
SELECT item_id, supplier_id, quantity, spend, benchmark,
       CASE WHEN x < 0 THEN -CAST(floor(-x * 1e6 + 0.5) AS BIGINT)
            ELSE CAST(floor(x * 1e6 + 0.5) AS BIGINT) END / 1e6 AS overspend
FROM compared
