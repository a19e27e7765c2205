SELECT po_id, po_rev, line_id, supplier_id, order_date, item_id, ordered_qty, price FROM order_lines
