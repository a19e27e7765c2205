SELECT item_id, suppliers, min_rate, max_rate, median_rate, benchmark FROM quality_benchmarks
