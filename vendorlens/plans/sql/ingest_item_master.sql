-- standalone
SELECT DISTINCT item_id, item_type, item_status, description FROM item_master
WHERE item_id IS NOT NULL AND item_type IS NOT NULL AND item_status IS NOT NULL
