, lot_rows AS (
    SELECT split_part(note, '|', 1) AS lot, item_id, qty,
           tran_type = 12 AND loc_id = 'RCV' AS is_rcv,
           tran_type = 24 AND loc_id = 'RCV' AND to_loc = 'IQC' AS is_insp,
           tran_type = 24 AND loc_id = 'IQC' AND to_loc = 'IQC_P' AS is_pass,
           tran_type = 24 AND loc_id = 'IQC' AND to_loc = 'MRB' AS is_rej
    FROM mv, params
    WHERE tran_date > params.start AND starts_with(note, 'RCV')
)
SELECT lot, item_id,
       CAST(coalesce(sum(CASE WHEN is_rcv THEN qty END), 0) AS DECIMAL(30, 6)) AS received_qty,
       CAST(coalesce(sum(CASE WHEN is_insp THEN qty END), 0) AS DECIMAL(30, 6)) AS inspected_qty,
       CAST(coalesce(sum(CASE WHEN is_pass THEN qty END), 0) AS DECIMAL(30, 6)) AS passed_qty,
       CAST(coalesce(sum(CASE WHEN is_rej THEN qty END), 0) AS DECIMAL(30, 6)) AS rejected_qty
FROM lot_rows WHERE is_rcv OR is_insp OR is_pass OR is_rej
GROUP BY lot, item_id
