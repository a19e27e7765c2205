SELECT po_id, supplier_id, item_id, receipts, po_units / 1e9 AS po_score FROM po_units
