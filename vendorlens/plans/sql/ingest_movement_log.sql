-- standalone
SELECT DISTINCT * FROM movement WHERE tran_date IS NOT NULL AND item_id IS NOT NULL
