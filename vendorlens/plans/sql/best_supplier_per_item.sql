SELECT item_id, supplier_id, total_score, total_score - next_total AS runner_up_gap
FROM (SELECT *, row_number() OVER w AS rn, lead(total_score) OVER w AS next_total
      FROM three_factor_scorecard WHERE total_score IS NOT NULL
      WINDOW w AS (PARTITION BY item_id ORDER BY total_score DESC, supplier_id ASC))
WHERE rn = 1
