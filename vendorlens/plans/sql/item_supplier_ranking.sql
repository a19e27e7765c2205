SELECT item_id, supplier_id, total_score,
       CASE WHEN total_score IS NULL THEN NULL
            ELSE CAST(rank() OVER (PARTITION BY item_id ORDER BY total_score DESC NULLS LAST) AS INTEGER) END AS rank,
       count(*) OVER (PARTITION BY item_id) AS suppliers
FROM three_factor_scorecard
