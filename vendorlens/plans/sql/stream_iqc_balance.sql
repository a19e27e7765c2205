-- standalone
SELECT item_id,
       CAST(coalesce(sum(CASE WHEN to_loc = 'IQC' THEN qty END), 0) AS DECIMAL(30, 6)) AS into_iqc,
       CAST(coalesce(sum(CASE WHEN loc_id = 'IQC' THEN qty END), 0) AS DECIMAL(30, 6)) AS out_of_iqc,
       CAST(coalesce(sum(CASE WHEN to_loc = 'IQC' THEN qty END), 0)
            - coalesce(sum(CASE WHEN loc_id = 'IQC' THEN qty END), 0) AS DECIMAL(30, 6)) AS balance
FROM (SELECT DISTINCT * FROM movement)
WHERE tran_type = 24 AND item_id IS NOT NULL AND (to_loc = 'IQC' OR loc_id = 'IQC')
GROUP BY item_id
