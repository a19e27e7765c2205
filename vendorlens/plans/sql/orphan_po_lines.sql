-- standalone
SELECT DISTINCT l.po_id, l.po_rev, l.line_id, l.item_id
FROM po_line l
WHERE NOT EXISTS (SELECT 1 FROM po_header h WHERE h.po_id = l.po_id AND h.po_rev = l.po_rev)
