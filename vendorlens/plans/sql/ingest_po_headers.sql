-- standalone
SELECT DISTINCT * FROM po_header WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL
