, cur AS (
    SELECT DISTINCT h.po_id, h.po_rev, h.supplier_id, h.order_date, h.po_status
    FROM po_header h
    WHERE h.po_rev = (SELECT max(x.po_rev) FROM po_header x WHERE x.po_id = h.po_id)
),
open_lines AS (
    SELECT c.po_id, c.supplier_id, l.item_id, c.order_date, CAST(sum(l.ordered_qty) AS DECIMAL(30, 6)) AS ordered
    FROM cur c
    JOIN (SELECT DISTINCT po_id, po_rev, line_id, item_id, ordered_qty FROM po_line
          WHERE line_type = 0 AND line_status = 1 AND item_id IS NOT NULL) l
      ON c.po_id = l.po_id AND c.po_rev = l.po_rev, params
    WHERE c.po_status IN (1, 2) AND starts_with(c.po_id, 'PMS') AND c.order_date <= params.as_of
    GROUP BY c.po_id, c.supplier_id, l.item_id, c.order_date
),
got AS (
    SELECT po_id, item_id, CAST(sum(qty) AS DECIMAL(30, 6)) AS received
    FROM mv, params WHERE tran_type = 12 AND tran_date <= params.as_of AND po_id IS NOT NULL
    GROUP BY po_id, item_id
)
SELECT o.po_id, o.supplier_id, o.item_id, o.order_date, o.ordered,
       CAST(coalesce(g.received, 0) AS DECIMAL(30, 6)) AS received,
       CAST(o.ordered - coalesce(g.received, 0) AS DECIMAL(30, 6)) AS outstanding,
       CAST((SELECT as_of FROM params) - o.order_date AS INTEGER) AS age_days
FROM open_lines o LEFT JOIN got g ON o.po_id = g.po_id AND o.item_id = g.item_id
WHERE o.ordered - coalesce(g.received, 0) > 0
