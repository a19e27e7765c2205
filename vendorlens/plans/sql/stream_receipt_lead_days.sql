-- standalone
SELECT m.log_id, m.po_id, m.po_rev, m.item_id, h.supplier_id, m.tran_date, h.order_date,
       CAST(m.tran_date - h.order_date AS INTEGER) AS lead_days
FROM (SELECT DISTINCT * FROM movement) m
JOIN (SELECT DISTINCT po_id, po_rev, supplier_id, order_date FROM po_header) h
  ON m.po_id = h.po_id AND m.po_rev = h.po_rev
WHERE m.tran_type = 12 AND m.qty > 0
