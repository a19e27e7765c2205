-- standalone
WITH mv AS (
    SELECT DISTINCT log_id, tran_date, tran_type, item_id, qty, loc_id, to_loc, po_id, po_rev, split_part(note, '|', 1) AS lot
    FROM movement WHERE tran_date IS NOT NULL AND item_id IS NOT NULL AND starts_with(note, 'RCV')
),
receipt AS (
    SELECT * FROM mv WHERE tran_type = 12 AND loc_id = 'RCV' AND qty > 0
    QUALIFY row_number() OVER (PARTITION BY lot, item_id ORDER BY tran_date, log_id) = 1
),
inspected AS (SELECT lot, item_id, min(tran_date) AS d FROM mv WHERE tran_type = 24 AND loc_id = 'RCV' AND to_loc = 'IQC' GROUP BY ALL),
released AS (SELECT lot, item_id, max(tran_date) AS d FROM mv WHERE tran_type = 24 AND loc_id = 'IQC' AND to_loc = 'IQC_P' GROUP BY ALL),
heads AS (SELECT DISTINCT po_id, po_rev, supplier_id, order_date FROM po_header WHERE order_date IS NOT NULL)
SELECT h.supplier_id, r.item_id, count(*) AS lots, avg(r.tran_date - h.order_date) AS delivery_days,
       avg(i.d - r.tran_date) AS dock_days, avg(p.d - i.d) AS inspection_days, avg(p.d - h.order_date) AS total_days
FROM receipt r JOIN heads h USING (po_id, po_rev) JOIN inspected i USING (lot, item_id) JOIN released p USING (lot, item_id)
GROUP BY h.supplier_id, r.item_id
