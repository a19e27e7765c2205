SELECT * FROM inspected_lots
