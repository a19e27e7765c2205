-- standalone
WITH newest AS (SELECT po_id, max(po_rev) AS po_rev FROM po_line GROUP BY po_id),
on_order AS (
    SELECT l.po_id, l.item_id, sum(coalesce(l.received_qty, 0)) AS qty
    FROM (SELECT DISTINCT * FROM po_line) l JOIN newest n ON l.po_id = n.po_id AND l.po_rev = n.po_rev
    WHERE l.line_type = 0 AND l.item_id IS NOT NULL GROUP BY l.po_id, l.item_id
),
in_log AS (
    SELECT po_id, item_id, sum(qty) AS qty
    FROM (SELECT DISTINCT * FROM movement)
    WHERE tran_type = 12 AND po_id IS NOT NULL AND item_id IS NOT NULL GROUP BY po_id, item_id
)
SELECT coalesce(o.po_id, g.po_id) AS po_id, coalesce(o.item_id, g.item_id) AS item_id,
       CAST(coalesce(o.qty, 0) AS DECIMAL(30, 6)) AS line_qty,
       CAST(coalesce(g.qty, 0) AS DECIMAL(30, 6)) AS log_qty,
       CAST(coalesce(g.qty, 0) - coalesce(o.qty, 0) AS DECIMAL(30, 6)) AS difference,
       CASE WHEN o.po_id IS NULL THEN 'not_on_order' WHEN coalesce(g.qty, 0) = o.qty THEN 'agrees'
            WHEN g.po_id IS NULL THEN 'not_in_log' ELSE 'differs' END AS status
FROM on_order o FULL JOIN in_log g ON o.po_id = g.po_id AND o.item_id = g.item_id
