SELECT d.* FROM dock_receipts d
WHERE d.qty > 0
  AND NOT EXISTS (SELECT 1 FROM inspection_lot_quantities i WHERE i.lot = d.note AND i.item_id = d.item_id)
