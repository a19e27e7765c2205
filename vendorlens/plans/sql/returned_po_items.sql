SELECT * FROM returned_po_items
