SELECT * FROM passed_lots
