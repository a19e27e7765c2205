-- standalone
SELECT tran_date, tran_type, loc_id, to_loc, count(*) AS entries, count(DISTINCT item_id) AS items,
       CAST(sum(qty) AS DECIMAL(30, 6)) AS total_qty
FROM (SELECT DISTINCT * FROM movement)
GROUP BY tran_date, tran_type, loc_id, to_loc
