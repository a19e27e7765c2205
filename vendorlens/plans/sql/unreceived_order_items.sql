SELECT t.po_id, t.order_date, t.supplier_id, t.item_id, t.ordered
FROM po_item_totals t
WHERE NOT EXISTS (SELECT 1 FROM matched_receipts m
                  WHERE m.po_id = t.po_id AND m.item_id = t.item_id AND m.order_date = t.order_date)
