SELECT item_id, suppliers, min_price, max_price, median_price, benchmark FROM price_benchmarks
