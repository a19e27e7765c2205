-- standalone
SELECT log_id, po_id, item_id,
       CASE WHEN bad_po AND bad_item THEN 'both' WHEN bad_po THEN 'unknown_po' ELSE 'unknown_item' END AS reason
FROM (
    SELECT DISTINCT log_id, po_id, item_id,
           po_id IS NOT NULL AND po_id NOT IN (SELECT po_id FROM po_header WHERE po_id IS NOT NULL) AS bad_po,
           item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_master WHERE item_id IS NOT NULL) AS bad_item
    FROM movement WHERE tran_type = 12
)
WHERE bad_po OR bad_item
