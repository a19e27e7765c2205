-- standalone
SELECT log_id, count(*) AS copies FROM movement GROUP BY log_id HAVING count(*) > 1
