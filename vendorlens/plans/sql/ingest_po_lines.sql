-- standalone
SELECT DISTINCT l.* FROM po_line l
WHERE EXISTS (SELECT 1 FROM po_header h WHERE h.po_id = l.po_id AND h.po_rev = l.po_rev)
  AND NOT (l.line_type = 0 AND l.item_id IS NULL)
