-- standalone
SELECT supplier_id, count(*) AS name_count, list_sort(list(supplier_name)) AS names
FROM (SELECT DISTINCT supplier_id, supplier_name FROM po_header
      WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL)
GROUP BY supplier_id HAVING count(*) >= 2
