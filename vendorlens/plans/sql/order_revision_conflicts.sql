SELECT po_id, count(*) AS revisions, count(DISTINCT order_date) AS order_dates,
       count(DISTINCT supplier_id) AS suppliers
FROM hdr GROUP BY po_id HAVING count(*) >= 2
