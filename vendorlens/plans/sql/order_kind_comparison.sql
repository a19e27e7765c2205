-- standalone
WITH orders AS (
    SELECT DISTINCT po_id, po_rev, supplier_id, order_date, substr(po_id, 1, 3) AS kind
    FROM po_header
    WHERE po_status IN (1, 2) AND substr(po_id, 1, 3) IN ('PMS', 'EXC', 'SLV') AND order_date > CAST({as_of} AS DATE) - 90
),
lines AS (
    SELECT o.*, l.item_id, l.ordered_qty, l.price
    FROM orders o JOIN (SELECT DISTINCT po_id, po_rev, line_id, item_id, ordered_qty, price FROM po_line
                        WHERE line_type = 0 AND line_status IN (1, 2)) l USING (po_id, po_rev)
    WHERE l.item_id IS NOT NULL
),
prices AS (
    SELECT item_id, kind, count(DISTINCT po_id) AS orders,
           CAST(sum(CAST(ordered_qty AS DECIMAL(19, 6)) * CAST(price AS DECIMAL(18, 6))) AS DOUBLE)
           / nullif(CAST(sum(ordered_qty) FILTER (price IS NOT NULL) AS DOUBLE), 0) AS avg_price
    FROM lines GROUP BY item_id, kind
),
totals AS (SELECT DISTINCT po_id, kind, order_date, supplier_id, item_id FROM lines),
days AS (
    SELECT t.item_id, t.kind, avg(m.tran_date - t.order_date) AS mean_lead_days
    FROM totals t JOIN (SELECT DISTINCT * FROM movement) m ON m.po_id = t.po_id AND m.item_id = t.item_id
    WHERE m.tran_type = 12 AND m.tran_date > CAST({as_of} AS DATE) - 90 AND trunc(m.qty) > 0
    GROUP BY t.item_id, t.kind
)
SELECT p.item_id, p.kind, p.orders, p.avg_price, p.avg_price / nullif(b.avg_price, 0) AS price_ratio, d.mean_lead_days
FROM prices p
LEFT JOIN prices b ON b.item_id = p.item_id AND b.kind = 'PMS'
LEFT JOIN days d ON d.item_id = p.item_id AND d.kind = p.kind
