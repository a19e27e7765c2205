, all_lines AS (
    SELECT h.po_id, h.po_rev, l.line_id, h.supplier_id, h.order_date, l.item_id, l.price
    FROM (SELECT DISTINCT po_id, po_rev, supplier_id, order_date FROM po_header
          WHERE po_status IN (1, 2) AND starts_with(po_id, 'PMS')) h
    JOIN lin l ON h.po_id = l.po_id AND h.po_rev = l.po_rev
    WHERE l.price IS NOT NULL AND h.order_date IS NOT NULL AND h.supplier_id IS NOT NULL
      AND l.item_id IS NOT NULL
),
monthly AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month,
           row_number() OVER (PARTITION BY supplier_id, item_id, date_trunc('month', order_date)
                              ORDER BY order_date DESC, po_id DESC, po_rev DESC, line_id DESC) AS rn
    FROM all_lines
)
SELECT supplier_id, item_id, month, count(*) AS lines, min(price) AS min_price,
       max(price) AS max_price, max(CASE WHEN rn = 1 THEN price END) AS last_price
FROM monthly GROUP BY supplier_id, item_id, month
