-- standalone
WITH heads AS (
    SELECT DISTINCT po_id, po_rev, po_status, supplier_id FROM po_header WHERE starts_with(po_id, 'PMS')
    QUALIFY po_rev = max(po_rev) OVER (PARTITION BY po_id)
),
lines AS (
    SELECT DISTINCT po_id, po_rev, line_id, item_id, ordered_qty FROM po_line
    WHERE line_type = 0 AND line_status IN (1, 2) AND item_id IS NOT NULL
),
wanted AS (
    SELECT h.po_id, item_id, supplier_id, sum(ordered_qty) AS wanted
    FROM heads h JOIN lines l ON h.po_id = l.po_id AND h.po_rev = l.po_rev
    WHERE po_status IN (1, 2) GROUP BY ALL HAVING sum(ordered_qty) > 0
),
promised AS (
    SELECT po_id, item_id, promised_date FROM order_promise WHERE promised_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY po_id, item_id ORDER BY stated_at NULLS LAST, promise_id) = 1
),
receipts AS (SELECT DISTINCT log_id, po_id, item_id, tran_date, qty FROM movement WHERE tran_type = 12),
compared AS (
    SELECT w.*, p.promised_date,
           (SELECT min(d.tran_date) FROM receipts d
            WHERE d.po_id = w.po_id AND d.item_id = w.item_id
              AND (SELECT sum(r.qty) FROM receipts r
                   WHERE r.po_id = d.po_id AND r.item_id = d.item_id AND r.tran_date <= d.tran_date) >= w.wanted) AS filled
    FROM wanted w JOIN promised p ON w.po_id = p.po_id AND w.item_id = p.item_id
    WHERE promised_date <= (SELECT max(tran_date) FROM movement)
)
SELECT supplier_id, CAST(date_trunc('month', promised_date) AS DATE) AS month, count(*) AS due,
       count(*) FILTER (filled <= promised_date) AS on_time, count(*) FILTER (filled > promised_date) AS late,
       count(*) FILTER (filled <= promised_date) / count(*) AS on_time_share,
       avg(filled - promised_date) FILTER (filled > promised_date) AS mean_days_late
FROM compared GROUP BY ALL
