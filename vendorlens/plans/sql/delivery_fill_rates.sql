SELECT t.po_id, t.order_date, t.supplier_id, t.item_id, t.ordered,
       CAST(coalesce(g.r, 0) AS BIGINT) AS received_in_window,
       coalesce(g.r, 0) / NULLIF(t.ordered, 0) AS fill_rate
FROM po_item_totals t
LEFT JOIN (SELECT po_id, order_date, supplier_id, item_id, sum(received_qty) AS r
           FROM matched_receipts GROUP BY po_id, order_date, supplier_id, item_id) g
  ON t.po_id IS NOT DISTINCT FROM g.po_id AND t.order_date IS NOT DISTINCT FROM g.order_date
 AND t.supplier_id IS NOT DISTINCT FROM g.supplier_id AND t.item_id IS NOT DISTINCT FROM g.item_id
