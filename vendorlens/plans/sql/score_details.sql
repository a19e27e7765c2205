SELECT t.item_id, t.supplier_id, CAST(lp.price AS DOUBLE) AS price, pb.min_price AS price_min,
       pb.max_price AS price_max, pb.median_price AS price_median, pb.benchmark AS price_benchmark,
       lt.po_count, CAST(fr.inspected AS DOUBLE) AS inspected_qty, CAST(fr.passed AS DOUBLE) AS passed_qty,
       fr.r AS pass_rate, fr.min_rate AS rate_min, fr.max_rate AS rate_max,
       fr.median_rate AS rate_median, fr.s AS rate_benchmark
FROM three_factor_scorecard t
JOIN latest_prices lp ON lp.item_id = t.item_id AND lp.supplier_id = t.supplier_id
LEFT JOIN price_benchmarks pb ON pb.item_id = t.item_id
JOIN lead_time_scorecard lt ON lt.item_id = t.item_id AND lt.supplier_id = t.supplier_id
JOIN family_rates fr ON fr.item_id = t.item_id AND fr.supplier_id = t.supplier_id
