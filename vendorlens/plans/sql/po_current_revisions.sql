-- standalone
SELECT DISTINCT h.* FROM po_header h
WHERE h.po_rev = (SELECT max(x.po_rev) FROM po_header x WHERE x.po_id = h.po_id)
