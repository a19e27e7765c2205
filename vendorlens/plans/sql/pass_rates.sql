SELECT item_id, supplier_id, inspected, passed, pass_rate FROM pass_rates
