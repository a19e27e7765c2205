-- standalone
WITH mv AS (SELECT DISTINCT * FROM movement WHERE tran_date IS NOT NULL),
active AS (SELECT item_id FROM item_master WHERE item_type IN (0, 2) AND item_status = 0),
dock AS (
    SELECT log_id, item_id, supplier_id, note FROM mv
    WHERE tran_type = 12 AND loc_id = 'RCV' AND starts_with(note, 'RCV')
      AND item_id IN (SELECT item_id FROM active)
),
insp AS (
    SELECT split_part(note, '|', 1) AS lot, item_id, CAST(sum(qty) AS DECIMAL(30, 6)) AS inspected_qty
    FROM mv WHERE tran_type = 24 AND loc_id = 'RCV' AND to_loc = 'IQC' GROUP BY 1, 2
),
passq AS (
    SELECT note AS lot, item_id, CAST(sum(qty) AS DECIMAL(30, 6)) AS passed_qty
    FROM mv WHERE tran_type = 24 AND loc_id = 'IQC' AND to_loc = 'IQC_P' GROUP BY 1, 2
),
sums AS (
    SELECT d.item_id, d.supplier_id, CAST(sum(i.inspected_qty) AS DECIMAL(30, 6)) AS inspected,
           CAST(sum(p.passed_qty) AS DECIMAL(30, 6)) AS passed
    FROM dock d JOIN insp i ON d.note = i.lot AND d.item_id = i.item_id
    JOIN passq p ON i.lot = p.lot AND i.item_id = p.item_id
    GROUP BY d.item_id, d.supplier_id
),
units AS (
    SELECT *, CAST(passed * 1000000 AS HUGEINT) AS pn, CAST(inspected * 1000000 AS HUGEINT) AS dn FROM sums
)
SELECT item_id, supplier_id, inspected, passed,
       CAST(CAST(CASE WHEN dn = 0 THEN NULL
                      ELSE sign(pn) * sign(dn) * ((2 * abs(pn) * 100000 + abs(dn)) // (2 * abs(dn))) END
                 AS BIGINT) * CAST(0.00001 AS DECIMAL(6, 5)) AS DECIMAL(10, 5)) AS pass_rate
FROM units
