SELECT supplier_id, count(*) AS items, count(total_score) AS scored_items,
       sum(u) / count(u) / 3e5 AS mean_total, min(total_score) AS min_total, max(total_score) AS max_total
FROM (SELECT *, CASE WHEN total_score < 0 THEN -CAST(floor(-total_score * 3e5 + 0.5) AS BIGINT)
                     ELSE CAST(floor(total_score * 3e5 + 0.5) AS BIGINT) END AS u
      FROM three_factor_scorecard)
GROUP BY supplier_id
