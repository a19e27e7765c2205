SELECT i.lot, i.item_id, i.inspected_qty
FROM inspection_lot_quantities i
WHERE i.lot IS NOT NULL AND i.inspected_qty > 0
  AND NOT EXISTS (SELECT 1 FROM passed_lot_quantities p WHERE p.lot = i.lot AND p.item_id = i.item_id)
