SELECT * FROM passed_lot_quantities
