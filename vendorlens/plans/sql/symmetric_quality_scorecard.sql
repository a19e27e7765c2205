SELECT item_id, supplier_id,
       CASE WHEN r IS NULL OR s IS NULL THEN NULL
            WHEN s > 0.5 AND s < 1 THEN greatest(0e0, 5e0 + 5e0 * (r - s) / (1e0 - s))
            WHEN s > 0 AND s < 0.5 THEN least(10e0, 5e0 + 5e0 * (r - s) / s)
            WHEN s = 0.5 THEN 5e0 + 10e0 * (r - 0.5e0)
            WHEN s = 1 THEN 5e0
            WHEN s = 0 THEN 0e0
            ELSE NULL END AS pass_rate_score
FROM family_rates
