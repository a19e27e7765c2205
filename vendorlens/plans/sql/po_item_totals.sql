SELECT * FROM po_item_totals
